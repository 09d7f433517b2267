"""Column expressions that split a Markdown document into an array of sections or chunks.

Text is split on level-1 headings, then each section on its level-2 headings, and so on, so every
section inherits the titles of its ancestors. This requires no shuffle or Python UDF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace characters.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Formatting of heading paths and chunk text.
MAX_HEADING_LEVEL = 4
PATH_SEPARATOR = " > "
PARAGRAPH_BREAK = "\n\n"
CONTINUATION_SUFFIX = " (continued)"

_HORIZONTAL_RULE_PATTERN = r"(?U)\n[^\S\n]*+---[^\S\n]*+(?=\n|\z)"
_HEADING_MARKER_PATTERN = r"(?U)\n#{%d}(?=[^\S\n][^\n])"
_HEADING_LINE_PATTERN = r"(?U)\n(#{1,%d}[^\S\n][^\n]++)" % MAX_HEADING_LEVEL


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def extract_heading_lines(text: Column) -> Column:
    """Return an array of heading lines, including their ``#`` markers."""
    return F.regexp_extract_all(
        F.concat(F.lit("\n"), text), F.lit(_HEADING_LINE_PATTERN)
    )


def get_active_heading(headings: Column, level: int) -> Column:
    """Return the heading active at `level` after `headings`: empty if reset by a parent, null if unaffected."""
    last_heading = F.try_element_at(
        F.filter(headings, lambda line: ~line.startswith("#" * (level + 1))), F.lit(-1)
    )
    return F.when(last_heading.startswith("#" * level), last_heading).when(
        last_heading.isNotNull(), ""
    )


def _build_section_struct(titles: Column, lines: Column) -> Column:
    """Build a section struct from its titles and text. Each line in `lines` is preceded by a newline."""
    return F.struct(titles.alias("titles"), lines.alias("lines"))


def _split_at_level(sections: Column, level: int) -> Column:
    def split_section(section: Column) -> Column:
        def build_subsection(part: Column, index: Column) -> Column:
            first_line = F.substring_index(part, "\n", 1)
            titles = F.concat(section["titles"], F.array(strip(first_line)))
            subsection = _build_section_struct(
                titles, F.substr(part, F.length(first_line) + 1)
            )
            return F.when(
                index == 0, _build_section_struct(section["titles"], part)
            ).otherwise(subsection)

        return F.transform(
            F.split(section["lines"], _HEADING_MARKER_PATTERN % level), build_subsection
        )

    return F.flatten(F.transform(sections, split_section))


def split_sections(text: Column) -> Column:
    """Return an array of (heading, heading_path, body) structs: the preamble first, then one per heading.

    A heading is a line with one to four ``#``, whitespace and at least one more character, even inside a
    code fence. Lines containing only ``---`` are dropped.
    """
    lines = F.regexp_replace(F.concat(F.lit("\n"), text), _HORIZONTAL_RULE_PATTERN, "")
    sections = F.array(_build_section_struct(F.array().cast("array<string>"), lines))
    for level in range(1, MAX_HEADING_LEVEL + 1):
        sections = _split_at_level(sections, level)
    return F.transform(
        sections,
        lambda section: F.struct(
            F.coalesce(F.try_element_at(section["titles"], F.lit(-1)), F.lit("")).alias(
                "heading"
            ),
            F.array_join(section["titles"], PATH_SEPARATOR).alias("heading_path"),
            strip(section["lines"]).alias("body"),
        ),
    )


def _pack_paragraphs(paragraphs: Column, path: Column, max_chars: int) -> Column:
    """Greedily pack paragraphs into chunks. Only positions and lengths are accumulated, so text is built once."""
    prefix = F.when(path != "", F.concat(path, F.lit(CONTINUATION_SUFFIX)))
    prefix_length = F.coalesce(F.length(prefix), F.lit(0))

    def build_state(starts: Column, size: Column, position: Column) -> Column:
        return F.struct(
            starts.alias("starts"), size.alias("filled"), position.alias("position")
        )

    def add_paragraph(acc: Column, length: Column) -> Column:
        starts = acc["starts"]
        size = acc["filled"] + length
        position = acc["position"] + 1
        split_state = build_state(
            F.concat(starts, F.array(position)), prefix_length + length, position
        )
        return F.when((position > 1) & (size > max_chars), split_state).otherwise(
            build_state(starts, size, position)
        )

    def build_chunks(acc: Column) -> Column:
        def build_chunk(start: Column, index: Column) -> Column:
            end = F.coalesce(F.get(acc["starts"], index + 1), acc["position"] + 1)
            return F.concat_ws(
                PARAGRAPH_BREAK,
                F.when(index > 0, prefix),
                F.slice(paragraphs, start, end - start),
            )

        return F.transform(acc["starts"], build_chunk)

    lengths = F.transform(paragraphs, F.length)
    return F.aggregate(
        lengths,
        build_state(F.array(F.lit(1)), F.lit(0), F.lit(0)),
        add_paragraph,
        build_chunks,
    )


def chunk_section(path: Column, body: Column, max_chars: int) -> Column:
    """Chunk a section's heading path and body, splitting on paragraph boundaries if longer than `max_chars`.

    Later chunks start with the path and ``(continued)``. Paragraphs are never split, so a chunk may exceed the limit.
    """
    text = F.when(path == "", body).otherwise(
        F.concat(path, F.lit(PARAGRAPH_BREAK), body)
    )
    paragraphs = F.when(F.length(text) <= max_chars, F.array(text)).otherwise(
        F.split(text, r"\n{2,}")
    )
    # Wrap the paragraphs in a single-element array so Spark evaluates the split once instead of per reference.
    return F.transform(
        F.array(paragraphs), lambda parts: _pack_paragraphs(parts, path, max_chars)
    )[0]


def chunks(text: Column, min_chars: int, max_chars: int) -> Column:
    """Return an array of (heading, heading_path, text) in document order, skipping sections under `min_chars`."""

    def build_section_chunks(section: Column) -> Column:
        heading = section["heading"]
        path = section["heading_path"]
        return F.transform(
            chunk_section(path, section["body"], max_chars),
            lambda chunk: F.struct(
                heading.alias("heading"),
                path.alias("heading_path"),
                chunk.alias("text"),
            ),
        )

    eligible_sections = F.filter(
        split_sections(text),
        lambda section: F.length(section["body"]) >= max(min_chars, 1),
    )
    return F.flatten(F.transform(eligible_sections, build_section_chunks))
