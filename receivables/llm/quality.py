"""Quality of documents by weak supervision: rules vote, and a posterior decides.

Each rule looks at one property of a text and votes good, bad or abstains. Only two
rules can tell a good text; the others know faults and abstain where they find none.
How often a rule is right on good and on bad texts is estimated from all votes together
by expectation-maximisation, without labels. A text is kept by its posterior
probability of being good, so no single rule has to pass. All work on texts is
DataFrame functions; only the counts of each combination of votes (at most 3 to the
number of rules) reach the driver.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receivables.llm.storage import stored

BLANKS = " \t\n\x0b\f\r"
REPEAT_WINDOW = 8
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GOOD, BAD, ABSTAIN = "g", "b", "-"
START = {GOOD: {GOOD: 0.5, BAD: 0.05, ABSTAIN: 0.45}, BAD: {GOOD: 0.1, BAD: 0.4, ABSTAIN: 0.5}}
START_WEIGHT = 10
#: ASCII characters of words that are neither letters nor marks of a sentence.
NO_LETTERS = "0123456789#*$%&|<>=+_~^@/\\{}[]"
# Words that prose in English, German, French and Spanish is full of.
COMMON_WORDS = ("the of and to in is it for that was on with as are be this der die und den von zu das mit ist nicht ein eine "
                "le la les des et que qui dans pour pas une el los las y del por con para").split()


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_measures(docs: DataFrame, name: str = "measures") -> DataFrame:
    """Adds a struct column with the measures of each text.

    n_words (runs of non-blank characters), word_chars (code points in them),
    n_symbols (characters of #*$%&|<>), n_lines and n_dup_lines (lines with a word,
    and those equal to an earlier one), n_repeat_words (words inside runs of 8 words
    that occur twice or more), n_distinct_words, n_common_words (of COMMON_WORDS), n_upper
    (A-Z), n_no_letters (of NO_LETTERS) and n_stops (.!?).
    All are 0 for a null text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    common = [F.xxhash64(F.lit(w)) for w in COMMON_WORDS]
    filled = lambda x: x != ""
    step = f"{name}_"
    lines = F.filter(F.split(text, "\n"), lambda x: F.ltrim(F.translate(x, BLANKS, " ")) != "")
    a = docs.withColumns({
        f"{step}words": F.transform(F.filter(F.split(text, "[ \t\n\\x0B\f\r]+"), filled), lambda w: F.xxhash64(w)),
        f"{step}lines": F.transform(lines, lambda x: F.xxhash64(x))})
    words, n = F.col(f"{step}words"), F.size(f"{step}words")
    a = a.withColumn(f"{step}runs", F.when(n >= REPEAT_WINDOW, F.transform(
        F.sequence(F.lit(0), n - REPEAT_WINDOW), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(REPEAT_WINDOW))))))
    runs = F.col(f"{step}runs")
    a = a.withColumn(f"{step}sorted", F.when(F.size(F.array_distinct(runs)) < F.size(runs), F.sort_array(
        F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    ordered = F.col(f"{step}sorted")
    a = a.withColumn(f"{step}starts", F.sort_array(F.transform(F.filter(ordered, lambda x, k: (
        F.coalesce(x.h == F.get(ordered, k - 1).h, F.lit(False)) | F.coalesce(x.h == F.get(ordered, k + 1).h, F.lit(False)))), lambda x: x.i)))
    starts = F.col(f"{step}starts")
    repeated = F.aggregate(F.transform(starts, lambda s, k: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(REPEAT_WINDOW)))),
                           F.lit(0), lambda total, x: total + x)
    measures = {
        "n_words": n, "word_chars": _without(text, BLANKS), "n_symbols": F.length(text) - _without(text, "#*$%&|<>"),
        "n_lines": F.size(f"{step}lines"), "n_dup_lines": F.size(f"{step}lines") - F.size(F.array_distinct(f"{step}lines")),
        "n_repeat_words": F.coalesce(repeated, F.lit(0)), "n_distinct_words": F.size(F.array_distinct(words)),
        "n_common_words": F.size(F.filter(words, lambda w: w.isin(*common))),
        "n_upper": F.length(text) - _without(text, UPPER), "n_no_letters": F.length(text) - _without(text, NO_LETTERS),
        "n_stops": F.length(text) - _without(text, ".!?")}
    return a.withColumn(name, F.struct(*(c.cast("long").alias(k) for k, c in measures.items()))).drop(
        *(f"{step}{x}" for x in ("words", "lines", "runs", "sorted", "starts")))


def base_failed(m: Column) -> Column:
    """Texts that no vote can save: under 20 words, or over 30 % of them in repeated runs."""
    return (m.n_words < 20) | (100 * m.n_repeat_words > 30 * m.n_words)


def votes(m: Column) -> dict[str, Column]:
    """Each rule's vote. The first two find good texts as well as bad ones, the rest only faults."""
    def vote(bad: Column, good: Column = F.lit(False)) -> Column:
        return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)

    letters, common = 1 - m.n_no_letters / m.word_chars, m.n_common_words / m.n_words
    length, distinct = m.word_chars / m.n_words, m.n_distinct_words / m.n_words
    return {
        "letters": vote(letters < 0.87, letters > 0.92),
        "common_words": vote(F.lit(False), common > 0.04),
        "symbols": vote(m.n_symbols / m.n_words > 0.1),
        "capitals": vote(m.n_upper / m.word_chars > 0.3),
        "word_length": vote((length < 2) | (length > 8)),
        "sentence_ends": vote(m.n_stops / m.n_words > 0.7),
        "repeated_lines": vote(10 * m.n_dup_lines > 3 * m.n_lines),
        "repeated_phrases": vote(10 * m.n_repeat_words > m.n_words),
        "vocabulary": vote((distinct < 0.3) & (m.n_words < 1000)),
    }


def fit_votes(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Posterior probability of being good for each combination of votes.

    Estimates how often each rule votes good, votes bad or abstains on good and on bad
    texts. START says what is believed before any votes are seen and weighs as much as
    START_WEIGHT texts.
    """
    rules = range(len(next(iter(counts), "")))
    share, rates = 0.8, {(r, y): dict(START[y]) for r in rules for y in (GOOD, BAD)}
    posterior: dict[str, float] = {}
    for _ in range(rounds):
        for combination in counts:
            odds = log(share / (1 - share)) + sum(log(rates[r, GOOD][v] / rates[r, BAD][v]) for r, v in enumerate(combination))
            posterior[combination] = 1 / (1 + exp(-max(-500.0, min(500.0, odds))))
        of = {GOOD: {c: n * posterior[c] for c, n in counts.items()}, BAD: {c: n * (1 - posterior[c]) for c, n in counts.items()}}
        total = {y: sum(weights.values()) for y, weights in of.items()}
        share = (0.8 * START_WEIGHT + total[GOOD]) / (START_WEIGHT + total[GOOD] + total[BAD])
        for (r, y), rate in rates.items():
            for v in rate:
                seen = sum(w for c, w in of[y].items() if c[r] == v)
                rate[v] = (START_WEIGHT * START[y][v] + seen) / (START_WEIGHT + total[y])
    return posterior


def judged(docs: DataFrame, name: str = "quality") -> DataFrame:
    """Adds a struct column: the measures, base_failed, p_good and kept.

    kept is false if base_failed, else whether the posterior p_good is at least 0.5.
    A null or empty text fails. Repeated rows are judged alike.
    """
    measured = stored(text_measures(docs, name), "measures")  # texts are measured once for both passes
    m, vote = F.col(name), F.concat(*votes(F.col(name)).values())
    failed = base_failed(m)
    counts = {r[0]: r[1] for r in measured.where(~failed).groupBy(vote).count().collect()}
    pairs = [x for c, p in fit_votes(counts).items() for x in (F.lit(c), F.lit(p))]
    p = F.when(~failed, F.element_at(F.create_map(*pairs), vote)) if pairs else F.lit(None).cast("double")
    return measured.withColumn(name, F.struct(f"{name}.*", failed.alias("base_failed"), p.alias("p_good"),
                                              F.coalesce(p >= 0.5, F.lit(False)).alias("kept")))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with their own columns, whatever these are called.

    Null and empty texts go; of repeated rows all stay or none.
    """
    name = "quality"
    while any(c.lower().startswith(name) for c in docs.columns):
        name += "_"
    return judged(docs, name).where(F.col(f"{name}.kept")).select(*docs.columns)
