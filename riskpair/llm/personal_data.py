"""Find personal data in documents.

Four patterns name what is surely personal: e-mail and IP addresses, payment
cards and phone numbers in international form. Less certain spans are judged by
weak supervision. A form labeler (regular expressions and checksums), a
gazetteer labeler (issuers, area codes, top-level domains) and a context
labeler (words before the span) vote on each. Expectation-maximisation
estimates from the votes alone how reliable each labeler is, and a naive Bayes
classifier of the span's votes and length, trained on the outcome, decides.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpair.llm.components import stored

#: A cheap test that a match needs, the pattern, and what a match must fulfil. Nothing follows
#: a repeated group, so that possessive repeats match the same and take no stack on long runs.
#: A start inside a run of characters can't succeed where the run's own start failed.
PATTERNS = {
    "email": ("contains(text, '@')", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++", "true"),
    "ip": (
        r"text rlike r'[0-9]\.[0-9]'",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"x.value rlike r'^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.|$)){4}'",
    ),
    "card": (r"text rlike r'[0-9][\x20-]?[0-9]'", r"[0-9](?:[\x20-]?[0-9])++", "length(x.digits) between 16 and 19 and luhn_check(x.digits)"),
    "phone": ("contains(text, '+')", r"\+[0-9][\x20().0-9-]+[0-9]", "length(x.digits) between 8 and 15"),
}

#: Less certain kinds: test, pattern, then the votes of the form and the gazetteer labeler.
CANDIDATES = {
    # Numbers written side by side, which the card pattern takes for a single one.
    "joined_card": (
        "exists(card, x -> length(x.digits) > 19)", r"(?<![0-9])[0-9]{16}(?![0-9])",
        "if(luhn_check(x.digits), 1, -1)", "if(x.digits rlike '^(4|5[1-5]|2[2-7]|3[47]|35|6011|65)', 1, -1)",
    ),
    "local_phone": (
        r"text rlike r'[0-9]{3}[.-][0-9]{4}'", r"(?<![0-9+().-]|[0-9)][\x20-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])",
        "if(x.digits rlike '^[2-9][0-9]{2}[2-9]', 1, -1)", "if(x.digits rlike '^(8(00|33|44|55|66|77|88)|2(02|12)|31[02]|415|617|713)', 1, 0)",
    ),
    "hidden_email": (
        r"text rlike r'(?i)[(\[]at[)\]]'", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[](?i:at)[)\]]\x20?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
        r"if(x.value rlike r'^[a-z0-9._%+-]*[a-z]', 1, 0)", r"if(x.value rlike r'(?i)\.(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$', 1, -1)",
    ),
}
CONTEXT_CHARS = 40
CUES = {
    "joined_card": "card|visa|credit|karte|carte|tarjeta|paid",
    "local_phone": "phone|call|tel|fax|mobile|anruf|appel",
    "hidden_email": "mail|contact|write|reach|schreib",
}
COUNTER_CUES = "order|version|isbn|invoice|serial|ticket|number of"

VOTES = ("form", "gazetteer", "context")
ITERATIONS = 50


def running_total(array: str) -> str:
    """SQL for the running sums of an int array, in blocks so that long ones stay cheap."""
    return f"""transform(array({array}), v -> flatten(transform(sequence(0, greatest(size(v) - 1, 0) div 256), b ->
        transform(array(aggregate(slice(v, 1, b * 256), 0, (p, q) -> p + q)), base ->
            transform(slice(v, b * 256 + 1, 256), (y, i) -> base + aggregate(slice(v, b * 256 + 1, i + 1), 0, (p, q) -> p + q)))[0])))[0]"""


def matches(needed: str, pattern: str) -> str:
    """SQL for all matches in `text`: from and to in characters, value and digits.

    A match's place follows from the lengths of the matches and gaps before it.
    """
    return f"""if({needed}, transform(array(struct(split(text, r'{pattern}', -1) as gaps, regexp_extract_all(text, r'{pattern}', 0) as hits)), m ->
        transform(array({running_total("transform(m.hits, (h, i) -> length(m.gaps[i]) + length(h))")}), ends ->
            transform(m.hits, (h, i) -> struct(ends[i] - length(h) as `from`, ends[i] as `to`, h as value, regexp_replace(h, '[^0-9]', '') as digits)))[0])[0],
        cast(array() as array<struct<`from`: int, `to`: int, value: string, digits: string>>))"""


def found_spans(docs: DataFrame) -> DataFrame:
    """doc_id, the certain spans by kind, and an array of candidates with their votes."""
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = found.withColumns({kind: F.expr(matches(needed, pattern)) for kind, (needed, pattern, _) in PATTERNS.items()})
    lists = []
    for kind, (needed, pattern, form, gazetteer) in CANDIDATES.items():
        before = f"substring(text, greatest(x.`from` - {CONTEXT_CHARS}, 0) + 1, least(x.`from`, {CONTEXT_CHARS}))"
        context = f"case when {before} rlike '(?i){COUNTER_CUES}' then -1 when {before} rlike '(?i){CUES[kind]}' then 1 else 0 end"
        lists.append(f"""transform({matches(needed, pattern)}, x -> struct('{kind}' as kind, x.`from`, x.`to`,
            {form} as form, {gazetteer} as gazetteer, {context} as context, least(length(x.value), 30) as length))""")
    place = lambda kind, fulfilled: f"transform(filter({kind}, x -> {fulfilled}), x -> struct(x.`from`, x.`to`)) as {kind}"
    return found.selectExpr("doc_id", *(place(kind, fulfilled) for kind, (*_, fulfilled) in PATTERNS.items()), f"concat({', '.join(lists)}) as candidates")


def reliabilities(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """How likely each pattern of votes names personal data, by expectation-maximisation.

    Labelers are taken to err independently; they start out as mostly right.
    """
    share, right = 0.5, {(i, truth): 0.8 for i in range(len(VOTES)) for truth in (1, -1)}
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(ITERATIONS):
        for votes in counts:
            like = {truth: math.prod(right[i, truth] if v == truth else 1 - right[i, truth] for i, v in enumerate(votes) if v) for truth in (1, -1)}
            chance[votes] = share * like[1] / (share * like[1] + (1 - share) * like[-1])
        total = sum(counts.values())
        share = (1 + sum(n * chance[v] for v, n in counts.items())) / (2 + total)
        for i, truth in right:
            weight = {v: n * (chance[v] if truth == 1 else 1 - chance[v]) for v, n in counts.items() if v[i]}
            right[i, truth] = (4 + sum(x for v, x in weight.items() if v[i] == truth)) / (5 + sum(weight.values()))
    return chance


def accepted_features(found: DataFrame) -> list[tuple]:
    """The combinations of kind, votes and length that the trained classifier takes for personal data.

    Only counts of the combinations, of which there are a few thousand at most, leave the cluster.
    """
    columns = ("kind", *VOTES, "length")
    counts = {tuple(r[:-1]): r[-1] for r in found.selectExpr("inline(candidates)").groupBy(*columns).count().collect()}
    accepted = []
    for kind in CANDIDATES:
        own = {x: n for x, n in counts.items() if x[0] == kind}
        votes: dict[tuple[int, ...], int] = defaultdict(int)
        for x, n in own.items():
            votes[x[1:4]] += n
        chance = reliabilities(votes)
        seen: dict[tuple, list[float]] = defaultdict(lambda: [1.0, 1.0])
        for x, n in own.items():
            for feature in [*enumerate(x[1:]), "all"]:
                seen[feature][0] += n * chance[x[1:4]]
                seen[feature][1] += n * (1 - chance[x[1:4]])
        odds = lambda feature: math.log(seen[feature][0] / seen[feature][1])
        accepted += [x for x in own if odds("all") + sum(odds(f) - odds("all") for f in enumerate(x[1:])) > 0]
    return accepted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of each document.

    Returns a row per input row: doc_id, n_email, n_ip, n_card, n_phone,
    base_sha256 (of these four kinds' spans) and spans (all, the judged kinds
    last), written kind:start:end by kind, then start, and joined by commas,
    in characters from the text's start. Null and empty texts have no spans;
    repeated rows are reported each; other columns are ignored; an empty table
    gives an empty result.
    """
    found = stored(found_spans(docs), "personal-data")
    keys = ", ".join(f"'{'/'.join(map(str, x))}'" for x in accepted_features(found)) or "''"
    more = f"filter(candidates, x -> concat_ws('/', x.kind, x.form, x.gazetteer, x.context, x.length) in ({keys}))"
    written = lambda kind, spans: f"transform({spans}, x -> concat_ws(':', {kind}, x.`from`, x.`to`))"
    base = f"concat({', '.join(written(repr(kind), kind) for kind in PATTERNS)})"
    return found.selectExpr("*", f"{base} as base").selectExpr(
        "doc_id", *(f"cast(size({kind}) as long) as n_{kind}" for kind in PATTERNS), "sha2(array_join(base, ','), 256) as base_sha256",
        f"array_join(concat(base, {written('x.kind', more)}), ',') as spans",
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in the whole documents table."""
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
