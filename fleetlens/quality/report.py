"""Render validation results as an HTML report, with one row per check regardless of data size."""

from collections.abc import Iterable, Mapping, Sequence
from html import escape

from pyspark.sql import Row

_STYLE = """
body { font: 15px/1.4 system-ui, sans-serif; margin: 2rem; color: #1f2328 }
table { border-collapse: collapse; margin-bottom: 2rem }
th, td { padding: .3rem .8rem; border-bottom: 1px solid #d0d7de; text-align: left; white-space: pre-wrap }
.failed { color: #b42318; font-weight: 600 }
"""


def render_report(
    source: str,
    results: Sequence[Row],
    columns: Sequence[Row],
    parse_errors: Mapping[str, int],
    unexpected_values: Sequence[Row] = (),
) -> str:
    """Render an HTML page with the overall status, check results, column types, parse errors and unexpected values."""
    failed_count = sum(not result.success for result in results)
    summary = (
        f"FAILED: {failed_count} of {len(results)} checks"
        if failed_count
        else f"PASSED: all {len(results)} checks"
    )
    if parse_error_count := sum(parse_errors.values()):
        summary += f"; {parse_error_count:,} lines or numbers can't be read"
    result_rows = (
        _render_row(
            (
                "passed" if r.success else "failed",
                r.check_name,
                r.evaluated,
                r.unexpected,
                r.observed,
            ),
            failed=not r.success,
        )
        for r in results
    )
    sections = [
        _render_table(
            "Checks",
            ("Result", "Check", "Evaluated", "Unexpected", "Observed"),
            result_rows,
        ),
        _render_table(
            "Columns", ("Column", "Declared type", "Read as"), map(_render_row, columns)
        ),
        _render_table(
            "Unreadable lines and numbers",
            ("Where", "Rows"),
            (_render_row(item, failed=item[1] > 0) for item in parse_errors.items()),
        ),
    ]
    if unexpected_values:
        value_rows = (
            _render_row((v.check_name, v.value_text, v.n_rows))
            for v in unexpected_values
        )
        sections.append(
            _render_table(
                "Most frequent unexpected values",
                ("Check", "Value", "Rows"),
                value_rows,
            )
        )
    return "\n".join(
        [
            '<!DOCTYPE html><html lang="en"><head><meta charset="utf-8">',
            f"<title>Registry validation</title><style>{_STYLE}</style></head><body>",
            f'<h1 class="{"failed" if failed_count or parse_error_count else "passed"}">{summary}</h1>',
            f"<p>Input: {escape(source)}</p>",
            *sections,
            "</body></html>",
        ]
    )


def _render_table(title: str, headings: Sequence[str], rows: Iterable[str]) -> str:
    header = "".join(f"<th>{heading}</th>" for heading in headings)
    return "\n".join([f"<h2>{title}</h2><table><tr>{header}</tr>", *rows, "</table>"])


def _render_row(cells: Sequence, failed: bool = False) -> str:
    opening_tag = '<tr class="failed">' if failed else "<tr>"
    return (
        opening_tag
        + "".join(f"<td>{_format_cell(cell)}</td>" for cell in cells)
        + "</tr>"
    )


def _format_cell(value: str | float | None) -> str:
    if value is None:
        return "&ndash;"
    if isinstance(value, str):
        return escape(value)
    return f"{value:,.0f}" if value == int(value) else f"{value:.6f}"
