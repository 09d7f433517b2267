import pytest

from paymart.retrieval.chunking import document_chunks, markdown_sections
from paymart.schema import KNOWLEDGE_DOCS
from tests.support import tuples
from tests.tables import create_table_df


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "# A\na\n### C\nc\n## B\nb",
            [(1, "A", "a"), (2, "A > C", "c"), (3, "A > B", "b")],
        ),
        ("intro\n## B\n# A", [(0, "", "intro"), (1, "B", ""), (2, "A", "")]),
        ("# A\n##### x\n#y\n#\n ---\xa0\n----", [(1, "A", "##### x\n#y\n#\n----")]),
        ("```\n# comment\n```", [(0, "", "```"), (1, "comment", "```")]),
        (
            "# A\r\n\r\nx\r\n## \r\n###\tC",
            [(1, "A", "x"), (2, "A > ", ""), (3, "A >  > C", "")],
        ),
        ("---\n \n---", []),
    ],
)
def test_splits_markdown_into_sections_by_heading(spark, text, expected):
    sections = markdown_sections(
        create_table_df(spark, KNOWLEDGE_DOCS, [{"text": text}])
    )
    assert tuples(sections.select("section_no", "heading_path", "body")) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("# A\n" + "\U0001f4b3" * 4, []),
        ("# A\n" + "\U0001f4b3" * 5, ["A\n\n" + "\U0001f4b3" * 5]),
        ("# A\n" + "x" * 40, ["A", "A (continued)\n\n" + "x" * 40]),
        ("short\n\n\n\nenough", ["short\n\n\n\nenough"]),
        ("a" * 15 + "\n\n\n" + "b" * 15 + "\n\nc", ["a" * 15 + "\n\n" + "b" * 15, "c"]),
        (
            "# A\n" + "a" * 29 + "\n\n" + "b" * 17 + "\n\nc",
            ["A\n\n" + "a" * 29, "A (continued)\n\n" + "b" * 17, "A (continued)\n\nc"],
        ),
    ],
)
def test_chunking_drops_short_sections_and_splits_long_sections(spark, text, expected):
    chunks = document_chunks(
        create_table_df(spark, KNOWLEDGE_DOCS, [{"text": text}]),
        min_chars=5,
        max_chars=30,
    )
    assert tuples(chunks.select("chunk_no", "text")) == list(
        enumerate(expected, start=1)
    )


def test_chunking_long_document_preserves_all_text(spark):
    paragraphs = [f"paragraph {n} " + "word " * 30 + "end" for n in range(20_000)]
    chunks = tuples(
        document_chunks(
            create_table_df(spark, KNOWLEDGE_DOCS, [{"text": "\n\n".join(paragraphs)}])
        ).select("text")
    )
    assert [
        paragraph for (text,) in chunks for paragraph in text.split("\n\n")
    ] == paragraphs
