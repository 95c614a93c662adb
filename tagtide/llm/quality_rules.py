"""Quality rules with adaptive thresholds per language and source. Uses no Python UDFs.

Each task builds quantile sketches of its documents (Greenwald-Khanna, as in Spark's
``percentile_approx``), which are merged per group, per language and for the corpus. Documents are
joined to their group's quartiles, which define the outlier thresholds (Tukey fences). Thresholds
lie far outside the quartiles rather than at a fixed percentile, so a clean group loses no rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    percentile_approx,
    size,
    sqrt,
    struct,
    when,
)

from tagtide.llm.documents import drop_rows, group_path, row_key, text_or_empty
from tagtide.llm.text_counts import text_counts, text_ratios
from tagtide.operators.joins import LookupTable, deterministic_salt, salted_join
from tagtide.runtime import materialize


@dataclass(frozen=True)
class Rule:
    """An outlier rule for one of the :func:`~tagtide.llm.text_counts.text_ratios`.

    ``least_spread`` is a lower bound on the interquartile range (IQR). Without it, a ratio that
    is zero for most documents would reject every document with a nonzero value.
    """

    ratio: str
    least_spread: float
    rejects_low: bool = False
    rejects_high: bool = True


DEFAULT_RULES = (
    Rule("word_length", 0.5, rejects_low=True),
    Rule("variety", 0.03, rejects_low=True, rejects_high=False),
    Rule("symbols", 0.025),
    Rule("capitals", 0.04),
    Rule("non_letters", 0.05),
    Rule("dup_lines", 0.075),
    Rule("repeats", 0.075),
)


@dataclass(frozen=True)
class QualityRules:
    """A configurable rule-based quality filter.

    ``groups`` lists the grouping columns, broadest first; null is a regular group value. A group
    with fewer than ``min_group_size`` documents falls back to its parent group's quartiles. Each
    threshold lies ``reach`` IQRs beyond its quartile. Ratios of short texts are noisy, so below
    the group's median word count the margin is scaled by ``sqrt(median / n_words)``.

    A base check runs first and is the same for all groups: at least ``min_words`` words, with at
    most ``max_repeat_percent`` of them in repeated n-grams. Documents that fail it, including null
    and empty ones, are rejected and excluded from the threshold calculation.
    """

    groups: Sequence[str] = ("lang", "source")
    rules: Sequence[Rule] = DEFAULT_RULES
    reach: float = 4.0
    min_group_size: int = 100
    min_words: int = 20
    max_repeat_percent: int = 30
    sketch_accuracy: int = 2000

    def judge(self, docs: DataFrame) -> DataFrame:
        """Evaluate the rules on every row. Duplicate rows are each counted and get the same result.

        Returns ``doc_id``, the :func:`~tagtide.llm.text_counts.text_counts`, ``base_failed``,
        ``kept``, ``broken_rules`` (the names of the ratios outside their thresholds) and
        ``row_key``. A value exactly at a threshold passes.
        """
        text_stats = docs.select(
            row_key(self.groups),
            group_path(self.groups).alias("group"),
            inline(array(text_counts(text_or_empty()))),
        )
        count_columns = text_stats.columns[2:]
        too_short = col("n_words") < self.min_words
        too_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        text_stats = materialize(text_stats, "text-counts").withColumn(
            "base_failed", too_short | too_repetitive
        )

        quartiles = materialize(
            self._quartiles(text_stats.filter("NOT base_failed")), "quartiles"
        )
        joined = LookupTable(quartiles, ["group"]).attach(
            text_stats, deterministic_salt("row_key"), "left"
        )
        violations = [when(self._breaks(rule), rule.ratio) for rule in self.rules]
        return joined.withColumn(
            "broken_rules", array_compact(array(*violations))
        ).select(
            "row_key.doc_id",
            *count_columns,
            "base_failed",
            (~col("base_failed") & (size("broken_rules") == 0)).alias("kept"),
            "broken_rules",
            "row_key",
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the input rows that pass :meth:`judge`, unchanged."""
        rejected = materialize(
            self.judge(docs).filter("NOT kept").select("row_key"), "rejected"
        )
        return drop_rows(docs, rejected, self.groups)

    def _quartiles(self, text_stats: DataFrame) -> DataFrame:
        """Return ``quartiles`` per ``group``, from its narrowest scope with enough documents."""
        depth = len(self.groups)
        scopes = explode(array(*(F.slice("group", 1, n) for n in range(depth + 1))))
        ratios = text_ratios()
        metrics = {"n_words": col("n_words")} | {
            r.ratio: ratios[r.ratio] for r in self.rules
        }
        sketches = [
            percentile_approx(value, [0.25, 0.5, 0.75], self.sketch_accuracy).alias(
                name
            )
            for name, value in metrics.items()
        ]
        scope_stats = (
            text_stats.withColumn("scope", scopes)
            .groupBy("scope")
            .agg(count("*").alias("n"), struct(*sketches).alias("quartiles"))
        )
        scope_stats = materialize(scope_stats, "sketched-scopes")

        eligible_scopes = scope_stats.filter(
            (col("n") >= self.min_group_size) | (size("scope") == 0)
        )
        groups = scope_stats.filter(size("scope") == depth).select(
            col("scope").alias("group")
        )
        candidates = salted_join(
            groups.withColumn("scope", scopes),
            eligible_scopes,
            ["scope"],
            deterministic_salt("group"),
        )
        return candidates.groupBy("group").agg(
            max_by("quartiles", size("scope")).alias("quartiles")
        )

    def _breaks(self, rule: Rule) -> Column:
        value = text_ratios()[rule.ratio]
        quartiles = col("quartiles")
        q1 = quartiles[rule.ratio][0]
        q3 = quartiles[rule.ratio][2]
        length_factor = quartiles["n_words"][1] / greatest("n_words", lit(1))
        iqr = greatest(q3 - q1, lit(rule.least_spread))
        margin = self.reach * iqr * sqrt(greatest(length_factor, lit(1)))
        return ((value < q1 - margin) & rule.rejects_low) | (
            (value > q3 + margin) & rule.rejects_high
        )
