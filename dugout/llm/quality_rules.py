"""Quality rules whose cutoffs keep false rejections under a proven limit.

Each rule scores a document; higher is worse. For every stratum and rule the
cutoffs are tried from the loosest to the strictest on documents labelled as
good. One is certified if an exact binomial test shows, at the corrected
level, that it rejects less than the rule's part of the allowed share; the
first that fails ends the sequence, so the cutoffs of a rule need no
correction among themselves. The level is split over all strata and rules.
Of the certified cutoffs the one that rejects the most bad documents is used.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouts", "n_same_next")
#: Cutoffs from loose to strict.
CUTOFFS = (2.0, 1.0, 0.7, 0.5, 0.35, 0.25, 0.18, 0.12, 0.08, 0.05, 0.03)


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words that lie in a window found twice or more, the first one included."""
    windows = list(map(hash, zip(*(words[i:] for i in range(window)))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, upto = Counter(windows), 0, 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered += i + window - max(i, upto)
            upto = i + window
    return covered


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one whole text, words being runs without space or tab to carriage return."""
    data = (text or "").encode()
    words = data.split()
    dup_lines = n_lines = 0
    seen: set[bytes] = set()
    for line in data.split(b"\n"):
        if line.strip(WHITE):
            n_lines += 1
            dup_lines += line in seen
            seen.add(line)
    spaces = len(data) - len(data.translate(None, WHITE))
    return (len(words), len(text or "") - spaces, len(data) - len(data.translate(None, SYMBOLS)), dup_lines,
            repeated_words(words), n_lines, data.count(b"!"), sum(a == b for a, b in zip(words, words[1:])))


def measured(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns and ``MEASURES`` of every row; a null text has no words."""

    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES))

    return docs.select(F.struct(*keep).alias("kept"), measures(F.col(text_col)).alias("m")).select("kept.*", "m.*")


def base_failed() -> Column:
    """Under ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def rule_scores() -> dict[str, Column]:
    """Shares of a document that good text keeps low."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "symbols": F.col("n_symbols") / words,
        "shouts": F.col("n_shouts") / words,
        "same_next": F.col("n_same_next") / words,
        "repeats": F.col("n_repeat_words") / words,
        "dup_lines": F.col("n_dup_lines") / lines,
    }


def at_most(successes: int, trials: int, share: float) -> float:
    """The chance of at most ``successes`` in ``trials`` of probability ``share``; 1 where they exceed the mean."""
    if successes >= trials * share:
        return 1.0
    term = math.exp(math.lgamma(trials + 1) - math.lgamma(successes + 1) - math.lgamma(trials - successes + 1)
                    + successes * math.log(share) + (trials - successes) * math.log1p(-share))
    total = 0.0
    for k in range(successes, -1, -1):
        total += term
        term *= k * (1 - share) / ((trials - k + 1) * share)
        if term < total * 1e-17:
            break
    return total


def certified_cutoff(good: list[int], bad: list[int], limit: float, level: float) -> float | None:
    """The certified cutoff that rejects the most bad documents, if any rejects one.

    Entry i of ``good`` and ``bad`` counts the documents whose score exceeds
    exactly i of the cutoffs, which are the i strictest.
    """
    trials, best, most = sum(good), None, 0
    for i, cutoff in enumerate(CUTOFFS):
        over = len(CUTOFFS) - i
        if at_most(sum(good[over:]), trials, limit) > level:
            break
        if (hits := sum(bad[over:])) > most:
            best, most = cutoff, hits
    return best


def learn_cutoffs(labelled: DataFrame, false_rejections: float = 0.02, error: float = 0.05) -> DataFrame:
    """Certified cutoffs: stratum, rule, cutoff (null if none can be certified).

    ``labelled`` holds stratum, good (boolean) and the measures of documents that pass the base rules.
    With probability 1 - ``error`` no stratum's rules reject more than ``false_rejections`` of its good documents.
    """
    scores = rule_scores()
    strata = labelled.select("stratum").distinct().count()
    limit, level = false_rejections / len(scores), error / max(1, strata * len(scores))
    over = lambda score: sum((score > F.lit(c)).cast("int") for c in CUTOFFS)
    counts = labelled.select("stratum", "good", F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), over(score).alias("over")) for name, score in scores.items()])).alias("s"),
    ).groupBy("stratum", "s.rule", "good", "s.over").agg(F.count("*").alias("docs"))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        tally = {kind: [0] * (len(CUTOFFS) + 1) for kind in (True, False)}
        for good, exceeded, docs in zip(rows.good, rows.over, rows.docs):
            tally[bool(good)][int(exceeded)] += int(docs)
        return pd.DataFrame({"stratum": [rows.stratum.iloc[0]], "rule": [rows.rule.iloc[0]], "cutoff": pd.array(
            [certified_cutoff(tally[True], tally[False], limit, level)], dtype="Float64")})

    # A group holds one row per label and number of cutoffs exceeded.
    return counts.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff double")


def judge(measures: DataFrame, labels: DataFrame, id_col: str = "doc_id", stratum_col: str = "lang",
          false_rejections: float = 0.02, error: float = 0.05) -> DataFrame:
    """``measures`` with base_failed, failed_rules (array) and kept.

    ``measures`` comes from ``measured`` and is read twice, so give a stored table.
    ``labels`` holds the id and quality (1 good, 0 bad); null labels and ids
    labelled both ways are left out. Null strata are one stratum, and one
    without labels has no cutoffs: its documents fall by the base rules alone.
    """
    rows = measures.withColumn("stratum", F.coalesce(F.concat(F.lit("="), F.col(stratum_col)), F.lit("")))
    known = labels.where(F.col("quality").isNotNull()).groupBy(id_col).agg(
        F.min("quality").alias("least"), F.max("quality").alias("most")).where("least = most")
    holdout = rows.where(~base_failed()).join(known, id_col).withColumn("good", F.col("least") == 1)
    cutoffs = learn_cutoffs(holdout, false_rejections, error).where("cutoff IS NOT NULL").groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    failed = F.array_compact(F.array(*[
        F.when(score > F.try_element_at("cutoffs", F.lit(name)), F.lit(name)) for name, score in rule_scores().items()]))
    return (
        rows.join(cutoffs, "stratum", "left")
        .withColumn("base_failed", base_failed())
        .withColumn("failed_rules", F.coalesce(failed, F.array().cast("array<string>")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("stratum", "cutoffs")
    )
