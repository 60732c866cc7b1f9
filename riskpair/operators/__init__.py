"""DataFrame operators: cleaning, the user join, scoring, reports, checks and profiles."""
