"""Collect a feed's distinct titles pass by pass, until it reaches its cap or stops yielding new titles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.feeds.titles import find_first_seen_titles
from gleanery.operators.keyed import top_per_key


@dataclass(frozen=True)
class StopRules:
    """Stop a feed at ``cap`` titles (None for no cap), after ``patience`` idle passes in a row, or at ``max_passes``."""

    cap: int | None = 1400
    patience: int = 5

    @property
    def max_passes(self) -> int:
        """Return the pass limit: enough to reach the cap at ten titles per pass, plus a margin of twenty."""
        return 40 if self.cap is None else self.cap // 10 + 20

    def admitted(self) -> Column:
        """Return the number of titles ``seen`` so far, limited to ``cap``."""
        return F.least("seen", F.lit(self.cap))

    def reason(self) -> Column:
        """Return the stop reason for a row of ``compute_new_titles_per_pass``, or null if the feed continues.

        Does not check whether an earlier pass already stopped the feed.
        """
        return (
            F.when(F.expr("step > 1 and not has_tiles and seen = 0"), "empty")
            .when(F.col("seen") >= F.lit(self.cap), "cap")
            .when(F.col("idle") >= self.patience, "idle")
            .when(F.col("step") >= self.max_passes, "max_passes")
        )


def compute_new_titles_per_pass(passes: DataFrame, max_passes: int) -> DataFrame:
    """Return each feed's first ``max_passes`` passes, numbered by ``step``, with their sorted new titles (``fresh``).

    ``seen`` is the running title count and ``idle`` is the number of passes since the last new title. The limit is
    applied before a feed's passes are shuffled to one partition, so the work per task is bounded for any feed length.
    """
    deduplicated_df = passes.select(
        "feed_id", "pass_no", "has_tiles", "titles"
    ).distinct()
    first_passes_df = top_per_key(
        deduplicated_df, ["feed_id"], ["pass_no"], max_passes
    ).withColumnRenamed("rank", "step")
    new_titles = find_first_seen_titles(first_passes_df, "step", "has_tiles").groupBy(
        "feed_id", "pass_no"
    )
    new_titles = new_titles.agg(
        F.max("step").alias("step"),
        F.max("has_tiles").alias("has_tiles"),
        F.sort_array(F.collect_list("title")).alias("fresh"),
    )
    running_window = Window.partitionBy("feed_id").orderBy("step")
    last_new_title_step = F.max(F.expr("if(size(fresh) > 0, step, 0)")).over(
        running_window
    )
    return new_titles.withColumns(
        {
            "seen": F.sum(F.size("fresh")).over(running_window),
            "idle": F.col("step") - last_new_title_step,
        }
    )


def apply_stop_rules(passes: DataFrame, rules: StopRules = StopRules()) -> DataFrame:
    """Return each feed's passes up to and including the first one with a stop ``reason``.

    ``titles`` is replaced with the sorted titles admitted by the pass, and ``total`` is their running count.
    """
    flagged_df = compute_new_titles_per_pass(passes, rules.max_passes).withColumns(
        {"reason": rules.reason(), "total": rules.admitted()}
    )
    preceding_window = (
        Window.partitionBy("feed_id")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        flagged_df.withColumn("earlier_ends", F.count("reason").over(preceding_window))
        .filter("earlier_ends = 0")
        .withColumn(
            "titles",
            F.expr("slice(fresh, 1, int(greatest(size(fresh) - (seen - total), 0)))"),
        )
        .select("feed_id", "pass_no", "has_tiles", "titles", "total", "reason")
    )


def explode_admitted_titles(processed_passes: DataFrame) -> DataFrame:
    """Return one row per feed and title, with the pass that admitted it and its position in admission order."""
    exploded_df = processed_passes.selectExpr(
        "feed_id", "pass_no", "total - size(titles) as before", "posexplode(titles)"
    )
    return exploded_df.selectExpr(
        "feed_id",
        "col as title",
        "pass_no as first_pass",
        "int(before + pos + 1) as admitted_no",
    )


def collect_sorted_titles(processed_passes: DataFrame) -> DataFrame:
    """Collect each non-empty feed's ``title`` and ``first_pass`` pairs into ``lines``, sorted by code point."""
    lines = F.sort_array(F.collect_list(F.struct("title", "first_pass")))
    return (
        explode_admitted_titles(processed_passes)
        .groupBy("feed_id")
        .agg(lines.alias("lines"))
    )


def compare_stop_rules(passes: DataFrame, rule_sets: Sequence[StopRules]) -> DataFrame:
    """Report where and why each feed stops under each rule set. A feed that runs out of snapshots first is ``open``."""

    def get_final_state(rules: StopRules) -> Column:
        reason = rules.reason()
        state = F.struct(
            F.lit(rules.cap is not None).alias("capped"),
            F.col("pass_no").alias("last_pass"),
            F.col("step").alias("passes"),
            rules.admitted().alias("titles"),
            F.coalesce(reason, F.lit("open")).alias("reason"),
        )
        return F.coalesce(F.min(F.when(reason.isNotNull(), state)), F.max(state))

    new_titles_df = compute_new_titles_per_pass(
        passes, max(rules.max_passes for rules in rule_sets)
    )
    final_states_df = new_titles_df.groupBy("feed_id").agg(
        F.array(*map(get_final_state, rule_sets)).alias("endings")
    )
    return final_states_df.selectExpr("feed_id", "inline(endings)")
