import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from riskpair.llm.packing import WordEncoder, best_two_fit, pack_documents
from tests.llm.helpers import documents, with_clashing_columns

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_are_the_tokenizer_s_and_fill_sequences_without_gaps(spark):
    draw = random.Random(4)
    parts = ["the", "The.", "isn't", "it's.", "été.", "ÉTÉ,", "12.5%", '"x"##', "<|endoftext|>", "<|endoftext|>.", "é.", "×.", "»..", " a", "日本.", "İ!", "...", "a_b.", "x y"]
    texts = [None, "", " \n", *(" ".join(draw.choices(parts, k=k)) for k in (1, 3, 9, 40, 40, 100, 500))] * 2
    docs = with_clashing_columns(documents(spark, texts))
    rows = pack_documents(docs, VOCABULARY, sequence_tokens=64, pieces_per_group=20).toPandas()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        want = [(a // 64, a, len(ids[a : a + 64]), zlib.crc32(ids[a : a + 64].tobytes())) for a in range(0, len(ids), 64)]
        assert list(own[["piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == want
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0


def test_bins_are_close_to_the_least_number():
    draw = np.random.default_rng(5)
    for lengths in (draw.integers(1, 2049, 5000), draw.integers(700, 1100, 999), np.full(7, 1025), np.zeros(0, int)):
        bins, places = best_two_fit(lengths, 2048)
        fill = np.bincount(bins, lengths) if len(lengths) else np.zeros(0)
        assert (fill <= 2048).all()
        assert len(fill) <= max(np.ceil(lengths.sum() / 2048) * 1.02 + 1, (lengths > 1024).sum(), -(-len(lengths) // 2) if len(lengths) == 999 else 0)


def test_two_smaller_pieces_replace_the_smallest_one():
    bins, _ = best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert bins[0] == bins[2] == bins[3] != bins[1]


def test_the_many_rare_words_of_a_corpus_are_tokenised_once():
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    tokenizer, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, words, **options):
            given.append(len(words))
            return tokenizer.encode_batch_fast(words, **options)

    encoder.tokenizer = Counting()
    slices = [np.frombuffer(b"".join(b"%06d" % i for i in range(a, a + 105_000)), np.uint8) for a in range(0, 420_000, 105_000)]
    start = np.arange(0, 630_000, 6)
    first, again = ([encoder.encode(data, start, start + 6) for data in slices] for _ in range(2))
    assert sum(given) == 420_000
    assert all((a == b).all() for one, other in zip(first, again) for a, b in zip(one, other))


def test_known_words_are_bounded_and_keep_their_ids():
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = WordEncoder(file.read(), most=5)
    for text in ("one two three", "three unbelievable four", "five one six two", "a b c d e f g", "two"):
        words = text.split()
        end = np.cumsum([len(w) for w in words])
        ids, lengths = encoder.encode(np.frombuffer("".join(words).encode(), np.uint8), np.r_[0, end[:-1]], end)
        want = [encoder.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
        assert ids.tolist() == sum(want, []) and lengths.tolist() == [len(x) for x in want]
        assert len(encoder.known) <= max(5, len(words))
