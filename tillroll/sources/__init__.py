"""Readers for register data and the typed sales table."""

from tillroll.sources.lines import (
    BLOCK_BYTES,
    number_lines,
    read_lines_table,
    read_text_lines,
    with_line_blocks,
)
from tillroll.sources.pos import parse_pos, pos_rejects, read_table

__all__ = [
    "BLOCK_BYTES",
    "number_lines",
    "read_lines_table",
    "read_text_lines",
    "with_line_blocks",
    "parse_pos",
    "pos_rejects",
    "read_table",
]
