"""Interpretable quality rules for documents, learned as an ordered decision list.

A rule is a conjunction of thresholds on simple text statistics ("share of symbols > 0.12 and
words per line > 40"). Rules are learned by sequential covering: grow a conjunction on one part
of the labelled documents, prune it on the other part, keep it if it is precise enough, set aside
what it covers, and go on. The list becomes one Spark ``CASE WHEN`` expression.

Statistics, learning and scoring are DataFrame and SQL functions throughout. The driver sees only
histograms of a few hundred cells per learning step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.session import checkpoint_root

SPACES = r"[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

# Statistics that rules may test, each a SQL expression over the columns of text_statistics.
FEATURES = {
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "shouted_share": "n_shouted / greatest(n_words, 1)",
    "mark_share": "n_marks / greatest(n_words, 1)",
    "digit_run_share": "n_numbers / greatest(n_words, 1)",
    "words": "n_words * 1.0D",
}
QUANTILES = [0.01, 0.03, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.97, 0.99]


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    threshold: float
    above: bool

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


def text_statistics(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: the id and counts over the whole text.

    Words are runs of characters other than space, tab, line feed, vertical tab, form feed and
    carriage return. ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` the words inside 8-word windows that occur at least twice in the text. A null
    text counts as empty, so all counts are 0. Other columns of ``docs`` are not carried along.
    """
    base = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = base.selectExpr(
        "doc_id",
        "text",
        f"array_remove(split(text, '{SPACES}'), '') AS words",
        # lines that hold at least one word
        r"filter(split(text, '\\n'), x -> x rlike '[^\\x20\\x09-\\x0D]') AS lines",
    )
    # transform(array(x), y -> f(y))[0] evaluates x once however often f uses y.
    hashed = words.selectExpr(
        "doc_id",
        "size(words) AS n_words",
        "length(array_join(words, '')) AS word_chars",
        f"regexp_count(text, '{SYMBOLS}') AS n_symbols",
        "size(lines) AS n_lines",
        "size(lines) - size(array_distinct(lines)) AS n_dup_lines",
        "regexp_count(text, '[A-Z]{4,}') AS n_shouted",
        "regexp_count(text, '[!?#*$%&|<>]+') AS n_marks",
        "regexp_count(text, '[0-9]{3,}') AS n_numbers",
        f"""CASE WHEN size(words) < {WINDOW} THEN array()
            ELSE transform(array(transform(words, w -> xxhash64(w))),
                           h -> transform(sequence(1, size(h) - {WINDOW - 1}), i -> xxhash64(slice(h, i, {WINDOW}))))[0]
            END AS windows""",
    )
    covered = f"""
        transform(array(sort_array(transform(windows, (h, i) -> named_struct('h', h, 'i', i)))),
          s -> transform(array(sort_array(transform(
                 filter(transform(s, (p, k) -> named_struct('i', p.i, 'again',
                          coalesce(p.h = get(s, k - 1).h, false) OR coalesce(p.h = get(s, k + 1).h, false))),
                        q -> q.again),
                 q -> q.i))),
               at -> aggregate(transform(at, (x, k) -> least({WINDOW}, coalesce(get(at, k + 1) - x, {WINDOW}))),
                               0, (total, n) -> total + n))[0])[0]"""
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_shouted", "n_marks", "n_numbers"]
    return hashed.selectExpr(
        "doc_id",
        *[f"CAST({c} AS BIGINT) AS {c}" for c in counts],
        f"CAST(CASE WHEN size(array_distinct(windows)) = size(windows) THEN 0 ELSE {covered} END AS BIGINT)"
        " AS n_repeat_words",
    )


def with_features(stats: DataFrame) -> DataFrame:
    return stats.selectExpr("*", *[f"CAST({e} AS DOUBLE) AS {name}" for name, e in FEATURES.items()])


def _histogram(binned: DataFrame) -> dict[str, list[tuple[int, int, int]]]:
    """Per feature: (bin, bad documents, good documents) of the given rows."""
    cells = binned.selectExpr(
        "bad", "inline(array(" + ", ".join(f"named_struct('f', '{f}', 'b', bin_{f})" for f in FEATURES) + "))"
    )
    rows = cells.groupBy("f", "b").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()
    out: dict[str, list[tuple[int, int, int]]] = {}
    for r in rows:
        out.setdefault(r.f, []).append((r.b, r.bad, r.good))
    return out


def _best_condition(
    cells: dict[str, list[tuple[int, int, int]]], cuts: dict[str, list[float]], min_bad: int
) -> tuple[Condition, float] | None:
    """The threshold whose side has the largest gain: bad documents kept, weighted by the rise in precision.

    Of thresholds of one feature that gain nearly the same, the strictest is taken, so that documents
    just outside the usual range stay.
    """
    found: list[tuple[float, str, float, bool, float]] = []
    for f in FEATURES:
        rows = cells.get(f, [])
        bad, good = sum(r[1] for r in rows), sum(r[2] for r in rows)
        if not bad:
            continue
        before = bad / (bad + good)
        for k, cut in enumerate(cuts[f]):
            for above in (True, False):
                side = [r for r in rows if (r[0] > k) == above]
                p, n = sum(r[1] for r in side), sum(r[2] for r in side)
                if p < min_bad or p + n == bad + good:
                    continue
                gain = p * (p / (p + n) - before)
                if gain > 0:
                    found.append((gain, f, cut, above, p / (p + n)))
    if not found:
        return None
    top = max(found, key=lambda x: x[0])
    near = [x for x in found if x[1] == top[1] and x[3] == top[3] and x[0] >= 0.97 * top[0]]
    _, f, cut, above, precision = (max if top[3] else min)(near, key=lambda x: x[2])
    return Condition(f, cut, above), precision


def learn_rules(
    labelled: DataFrame,
    max_rules: int = 8,
    max_conditions: int = 3,
    min_precision: float = 0.9,
    min_bad: int = 5,
) -> list[tuple[Condition, ...]]:
    """An ordered list of conjunctions that mark bad documents.

    ``labelled`` holds the feature columns and ``bad`` (1 or 0, no nulls), one row per labelled
    document; it should be materialised, since each learning step reads it. Two thirds of the
    documents grow rules, the rest prune and accept them. A rule is kept only if at least
    ``min_precision`` of what it covers on the pruning part is bad. No labels, or none of one kind:
    no rules.
    """
    levels = labelled.agg(*[F.percentile_approx(f, QUANTILES, 1000).alias(f) for f in FEATURES]).first()
    cuts = {}
    for f in FEATURES:  # quantiles, and even steps between the outer ones
        q = levels[f] or []
        steps = [q[0] + (q[-1] - q[0]) * k / 10 for k in range(1, 10)] if q else []
        cuts[f] = sorted({*q, *steps})

    def bins(f: str) -> Column:
        # number of cuts below the value: bin > k exactly if value > cuts[k]
        return sum((F.when(F.col(f) > c, 1).otherwise(0) for c in cuts[f]), F.lit(0)).alias(f"bin_{f}")

    part = F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0
    rest = labelled.select("bad", *FEATURES, part.alias("prune"), *[bins(f) for f in FEATURES])
    rules: list[tuple[Condition, ...]] = []
    while len(rules) < max_rules:
        conditions: list[Condition] = []
        grown = rest.where("NOT prune")
        while len(conditions) < max_conditions:
            found = _best_condition(_histogram(grown), cuts, min_bad)
            if not found:
                break
            conditions.append(found[0])
            grown = grown.where(found[0].column())
            if found[1] >= 0.995:
                break
        if not conditions:
            break
        # Pruning: keep the shortest beginning of the conjunction that is at its most precise.
        sums = []
        for k in range(len(conditions)):
            inside = conjunction(conditions[: k + 1])
            sums += [F.sum(F.when(inside, F.col("bad"))), F.count(F.when(inside, 1))]
        row = rest.where("prune").agg(*[c.alias(f"c{i}") for i, c in enumerate(sums)]).first()
        shares = [(row[2 * k] or 0) / row[2 * k + 1] if row[2 * k + 1] else 0.0 for k in range(len(conditions))]
        length = max(range(len(conditions)), key=lambda k: (round(shares[k], 3), -k)) + 1
        if shares[length - 1] < min_precision:
            break
        rule = tuple(conditions[:length])
        rules.append(rule)
        rest = rest.where(~conjunction(rule))
    return rules


def conjunction(conditions) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c.column()
    return out


def decision_list(rules: list[tuple[Condition, ...]]) -> Column:
    """The text of the first rule that holds for a row, null if none does."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(conjunction(rule), F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def apply_quality_rules(docs: DataFrame, labels: DataFrame, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Statistics and verdict of every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; rows with a null are ignored). A document
    fails the base check if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent of its words lie in repeated windows; otherwise the learned list
    decides, and ``failed_rule`` names the rule that rejected it. Repeated documents get a row each; an
    empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)  # makes sure that a checkpoint folder is set
    # One pass over the texts; learning and scoring then read the small table of statistics.
    stats = with_features(text_statistics(docs)).checkpoint()
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = (
        stats.join(known, "doc_id").select("doc_id", *FEATURES, (F.col("quality") == 0).cast("int").alias("bad")).checkpoint()
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (
        stats.withColumn("base_failed", failed)
        .withColumn("failed_rule", decision_list(learn_rules(labelled)))
        .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics, base check and learned verdict for every row of ``documents``."""
    judged = apply_quality_rules(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "failed_rule")
