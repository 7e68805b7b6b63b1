"""Detect candidate multiline CSV records block by block, using only counts.

A multiline record starts and ends on lines with an odd number of quotes and has no such line in between, so each
consecutive pair of odd-quote lines is a candidate span. ``turn`` indexes a file's odd-quote lines, and thus its spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.functions.cells import CELL_PATTERN, QUOTED_TEXT_PATTERN, full_match
from marketlens.functions.sql_text import Sql
from marketlens.operators.frames import aggregate_by
from marketlens.operators.keys import join_lookup
from marketlens.sources.scratch import materialize

# Patterns for a line that ends inside a quoted field, starts and ends inside one, or completes the record.
_OPENING_LINE = rf'(?:{CELL_PATTERN},)*+"{QUOTED_TEXT_PATTERN}'
_INNER_LINE = rf'{QUOTED_TEXT_PATTERN}(?:",{_OPENING_LINE})?'
_CLOSING_LINE = rf'{QUOTED_TEXT_PATTERN}"(?:,{CELL_PATTERN})*+'

_BLOCK_KEY = ["part", "block"]
_BLOCK_WINDOW = "(PARTITION BY part, block ORDER BY record_id)"
_PRECEDING_BLOCKS_WINDOW = "(PARTITION BY part ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def has_odd_quotes(text: Sql) -> Sql:
    """Check for an odd number of quotes. Such a line is not a complete record, but may start or end one."""
    return f"""(octet_length({text}) - octet_length(replace({text}, '"'))) % 2 = 1"""


def numbered(lines: DataFrame) -> tuple[DataFrame, bool]:
    """Return non-header lines with their line number as ``record_id``, and whether any file has multiple ``odd`` lines.

    ``lines`` must be materialized and have ``part``, ``block`` and a ``serial`` that is consecutive within each block.
    """
    blocks = aggregate_by(
        lines, _BLOCK_KEY, size="count(*)", serial="min(serial)", turns="count_if(odd)"
    ).selectExpr(
        *_BLOCK_KEY,
        f"zeroifnull(sum(size) OVER {_PRECEDING_BLOCKS_WINDOW}) - serial + 1 AS shift",
        f"zeroifnull(sum(turns) OVER {_PRECEDING_BLOCKS_WINDOW}) AS earlier_turns",
        "sum(turns) OVER (PARTITION BY part) AS file_turns",
    )
    blocks = materialize(blocks)
    data_lines = (
        lines.join(blocks, _BLOCK_KEY)
        .selectExpr("*", "serial + shift AS record_id")
        .filter("record_id > 1")
    )
    return data_lines, not blocks.filter("file_turns > 1").isEmpty()


def _count_delimiters(pattern: str, prefix: str, suffix: str) -> Sql:
    """Count the field delimiters in a line, or return null if it does not match ``pattern``.

    ``prefix`` and ``suffix`` supply the quotes needed to balance the line.
    """
    commas = f"""regexp_replace('{prefix}' || record_text || '{suffix}', '"[^"]*+"|[^",]++', '')"""
    return f"if({full_match('record_text', pattern)}, length({commas}), NULL)"


def assemble_multiline_records(
    lines: DataFrame, field_counts: DataFrame, max_chars: int | None
) -> DataFrame:
    """Concatenate each candidate span of ``numbered`` lines that forms one record with its file's field count (``width``).

    A candidate is discarded before its text is collected if its ``sound`` lines, which are valid records on their
    own, total more than ``max_chars`` characters, the limit for a valid record. Each result has its ``last_line``
    and flags for whether it contains a valid standalone line (``hides_record``), is missing a line's text
    (``lacks_text``), or ends on a line that could also start the next span (``may_overlap``).
    """
    opening_count = _count_delimiters(_OPENING_LINE, "", '"')
    inner_count = _count_delimiters(_INNER_LINE, '"', '"')
    closing_count = _count_delimiters(_CLOSING_LINE, '"', "")
    span_index_expr = f"earlier_turns + count_if(odd) OVER {_BLOCK_WINDOW} AS own_turn"
    inner_commas_expr = f"""CASE WHEN odd THEN NULL WHEN contains(record_text, '"') THEN {inner_count} ELSE 0 END AS inner_commas"""
    # A line that cannot be part of a multiline record only disqualifies its candidate, so avoid shuffling its text.
    pruned_text_expr = (
        "if(odd OR inner_commas IS NOT NULL, record_text, NULL) AS record_text"
    )
    passthrough_columns = (
        "record_id",
        "record_text",
        "has_return",
        "odd",
        "sound",
        "characters",
        "inner_commas",
    )
    candidate_lines = (
        lines.filter("earlier_turns < file_turns")
        .selectExpr("*", inner_commas_expr)
        .selectExpr("* EXCEPT (record_text)", pruned_text_expr)
        .selectExpr(*_BLOCK_KEY, *passthrough_columns, span_index_expr)
    )
    # An odd-quote line belongs to two candidates: it ends one and starts the next.
    exploded = candidate_lines.selectExpr(
        "*", "explode(if(odd, array(false, true), array(false))) AS closes"
    )
    delimiter_count = f"CASE WHEN closes THEN {closing_count} WHEN odd THEN {opening_count} ELSE inner_commas END"
    text_expr = r"record_text || CASE WHEN closes THEN '' WHEN has_return THEN '\r\n' ELSE '\n' END"
    span_lines = exploded.selectExpr(
        "*",
        "own_turn - int(closes) AS turn",
        f"{delimiter_count} AS separators",
        f"{text_expr} AS text",
    )
    span_stats = aggregate_by(
        span_lines,
        ["part", "turn"],
        width="if(count_if(odd) = 2 AND count(separators) = count(*), sum(separators) + 1, NULL)",
        hidden="sum(if(sound, characters, 0))",
    )
    eligible_spans = span_stats.filter(
        f"hidden <= {max_chars}" if max_chars else "true"
    ).join(field_counts, ["part", "width"])
    return aggregate_by(
        join_lookup(
            span_lines.filter("separators IS NOT NULL"),
            eligible_spans,
            ["part", "turn"],
        ),
        ["part", "file_id", "turn"],
        block="min(block)",
        record_id="min(record_id)",
        last_line="max(record_id)",
        record_text="array_join(sort_array(collect_list(struct(record_id, text))).text, '')",
        hides_record="bool_or(sound)",
        lacks_text="bool_or(text IS NULL)",
        may_overlap=f"bool_or(closes AND {full_match('record_text', _OPENING_LINE)})",
    )


def drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep every other span, starting with the first, in each chain of spans that share a boundary line."""
    successors = spans.selectExpr("part", "turn + 1 AS turn", "true AS follows")
    flagged = spans.join(successors, ["part", "turn"], "left").selectExpr(
        "*", "if(follows, NULL, turn) AS head"
    )
    chain_starts = aggregate_by(flagged, _BLOCK_KEY, head="max(head)")
    preceding_starts = chain_starts.selectExpr(
        *_BLOCK_KEY, f"max(head) OVER {_PRECEDING_BLOCKS_WINDOW} AS earlier_head"
    )
    chain_offset_expr = (
        f"turn - coalesce(max(head) OVER {_BLOCK_WINDOW}, earlier_head) AS steps"
    )
    return (
        flagged.join(preceding_starts, _BLOCK_KEY)
        .selectExpr(*spans.columns, chain_offset_expr)
        .filter("steps % 2 = 0")
    )
