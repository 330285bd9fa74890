"""Funnel analysis of session progress through a page flow.

A session is never collected in full. Each block of its rows is reduced to a fixed-size summary, and the
summaries are merged in order.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    expr,
    flatten,
    get,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from shoptrail.functions.reshaping import explode_fixed_rows
from shoptrail.plans.pages import SHOPPING_FLOW, pages_of
from shoptrail.plans.sessions import build_session_steps


def build_page_flow_funnel(
    actions: DataFrame, flow: Sequence[int] = SHOPPING_FLOW
) -> DataFrame:
    """Count the sessions that reach each step of ``flow``, both overall and with no intervening pages."""
    if not flow:
        raise ValueError("a funnel needs at least one page")
    summaries = build_session_steps(actions, "page_id").summarised(
        partial(_summarize_steps, flow), partial(_merge_summaries, flow)
    )
    session_progress = summaries.select(
        expr("summary.advance[0] AS reached"),
        _longest_prefix_match(col("summary.outline"), flow).alias("direct"),
    )
    step_metrics = [
        {
            "step": step,
            "reached_sessions": f"count_if(reached >= {step})",
            "direct_sessions": f"count_if(direct >= {step})",
            "reached_before": f"count_if(reached >= {step - 1})" if step > 1 else "0L",
        }
        for step in range(1, len(flow) + 1)
    ]
    return session_progress.select(explode_fixed_rows(step_metrics)).selectExpr(
        "* EXCEPT (reached_before)",
        "try_divide(reached_sessions, reached_before) AS step_rate",
    )


def _summarize_steps(flow: Sequence[int], steps: Column) -> Column:
    def build_summary(pages: Column) -> Column:
        return struct(
            _advance(pages, flow).alias("advance"),
            _summarize_runs(pages, flow).alias("outline"),
        )

    return _evaluate_once(pages_of(steps, most_copies=len(flow)), build_summary)


def _merge_summaries(flow: Sequence[int], parts: Column) -> Column:
    """Merge the summaries of consecutive blocks of a session into one."""
    states = sequence(lit(0), lit(len(flow)))
    transitions = transform(
        states,
        lambda state: aggregate(parts, state, lambda acc, part: part.advance[acc]),
    )
    run_summary = _evaluate_once(
        flatten(parts.outline), lambda pages: _summarize_runs(pages, flow)
    )
    return struct(transitions.alias("advance"), run_summary.alias("outline"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, bound as a lambda variable so Spark doesn't recompute it for each reference."""
    return transform(array(value), func)[0]


def _to_array_literal(flow: Sequence[int]) -> Column:
    return lit(list(flow)).cast("array<bigint>")


def _advance(pages: Column, flow: Sequence[int]) -> Column:
    """Build a transition table from the number of steps completed before ``pages`` to the number completed after."""
    flow_pages = _to_array_literal(flow)

    def advance_state(state: Column, page: Column) -> Column:
        return state + page.eqNullSafe(get(flow_pages, state)).cast("int")

    return transform(
        sequence(lit(0), lit(len(flow))),
        lambda state: aggregate(pages, state, advance_state),
    )


def _longest_prefix_match(pages: Column, flow: Sequence[int]) -> Column:
    """Return the length of the longest ``flow`` prefix found contiguously in ``pages``. A null page breaks a match."""
    prefixes = lit(
        [f",{','.join(map(str, flow[:length]))}," for length in range(1, len(flow) + 1)]
    )
    page_path = concat(lit(","), array_join(pages, ",", "break"), lit(","))
    return _evaluate_once(
        page_path,
        lambda path: size(F.filter(prefixes, lambda prefix: path.contains(prefix))),
    )


def _summarize_runs(pages: Column, flow: Sequence[int]) -> Column:
    """Compact a long page array to its longest contiguous match and both ends, where a match may span blocks."""
    flow_length = len(flow)
    separator = array(lit(None))
    longest_match = F.slice(
        _to_array_literal(flow), 1, _longest_prefix_match(pages, flow)
    )
    compacted = concat(
        F.slice(pages, 1, flow_length),
        separator,
        longest_match,
        separator,
        F.slice(pages, -flow_length, flow_length),
    )
    return when(size(pages) > 3 * flow_length, compacted).otherwise(pages)
