"""The conversations and templates in these tests are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paymart.llm import plans
from paymart.llm.chat import ChatFormat, format_conversations, unescape
from paymart.llm.corpus import CONVERSATIONS_SCHEMA, read_conversations
from paymart.llm.template_compiler import compile_template, fold_constants
from paymart.llm.template_syntax import Constant, Name, Output, TemplateError, parse
from paymart.session import create_local_dataframe
from paymart.sources.workspace import written
from tests.llm.corpora import with_clashing_columns
from tests.support import session_settings, read_table_rows, tuples

EMPTY_LOOP_TEMPLATE = "{% for m in messages %}{% endfor %}"
MESSAGES = [
    {"role": "system", "content": " Be brief. "},
    {"role": "user", "content": "Hi"},
    {"role": "assistant", "content": "Yo"},
]

INSTRUCTION_TEMPLATE = """{{ bos }}{# one line for each turn #}
{%- for m in messages %}
    {%- set text = m['content'] | trim %}
    {%- if m.role == 'system' %}{% set tag = 'SYS' %}
    {%- elif m.role in ['user', 'tool'] %}{% set tag = 'INST' %}{% endif %}
    {%- if tag %}[{{ tag }} {{ loop.index }}/{{ loop.length }}] {{ text }}
    {%- else %}{% generation %}{{ text + eos }}{% endgeneration %}{% endif %}
    {{- '\\n' if not loop.last }}
{%- endfor %}!"""


def expected_digests(turns: list[dict]) -> set[tuple]:
    conversations = defaultdict(list)
    for turn in turns:
        sort_key = (turn["turn"] is None, turn["turn"] or 0)
        conversations[turn["conv_id"]].append(
            (*sort_key, turn["role"] or "", turn["text"] or "")
        )
    digests = set()
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests.add(
            (conv_id, len(conv_turns), transcript_digest, len(loss_text), loss_digest)
        )
    return digests


def test_turns_and_loss_mask_round_trip(corpus):
    spark, corpus_dir, _ = corpus
    digests_df = plans.chat_digests(
        format_conversations(
            with_clashing_columns(read_conversations(spark, corpus_dir))
        )
    )
    rows = tuples(digests_df)
    expected = expected_digests(read_table_rows(corpus_dir, "conversations"))
    assert {row[:5] for row in rows} == expected and len(rows) == len(expected)


def test_concatenated_parts_match_full_conversation(spark):
    chat_format = ChatFormat(
        INSTRUCTION_TEMPLATE, {"bos": "<s>", "eos": "</s>"}, ("<s", "</")
    )
    turns_df = create_local_dataframe(
        spark,
        [(1, n, *message.values()) for n, message in enumerate(MESSAGES)],
        CONVERSATIONS_SCHEMA,
    )
    parts = sorted(format_conversations(turns_df, chat_format, part_turns=1).collect())
    assert [part.text for part in parts] == [
        "<s>[SYS 1/3] Be brief.\n",
        "[INST 2/3] Hi\n",
        "Yo</s>!",
    ]
    assert [part.loss_spans for part in parts] == [[], [], [(0, 6)]]
    full_conversation = compile_template(chat_format.template, chat_format.constants)(
        MESSAGES
    )
    assert full_conversation.text == "".join(part.text for part in parts)


@pytest.mark.parametrize("session", ["spark", "harsh"])
def test_many_tied_turns_are_split_into_ordered_bounded_parts(request, session):
    spark = request.getfixturevalue(session)
    # Synthetic turns: null conversation IDs, null turn numbers, and a heavily duplicated row among regular ones.
    rows = [
        (None, n % 3, ("user", "assistant")[n % 2], f"stray {n}") for n in range(200)
    ]
    rows += [(1, None, "assistant", f"unnumbered {n % 70}") for n in range(150)]
    rows += [(2, n, "user", f"turn {n}") for n in range(-10, 30)] + [
        (2, 9, "assistant", "again")
    ] * 101
    rows += [(3, 0, "user", "short")]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        formatted_df = written(
            format_conversations(
                create_local_dataframe(spark, rows, CONVERSATIONS_SCHEMA), part_turns=4
            )
        )
    assert max(part.text.count("<|im_start|>") for part in formatted_df.collect()) <= 8
    expected = expected_digests(
        [
            dict(zip(("conv_id", "turn", "role", "text"), row, strict=True))
            for row in rows
        ]
    )
    digests = tuples(plans.chat_digests(formatted_df))
    assert {row[:5] for row in digests} == expected and len(digests) == 4


@pytest.mark.parametrize(
    ("expression", "text"),
    [
        ("1 + 2 - -4", "7"),
        ("'a' + ' b ' | trim | upper ~ 7 % 4", "aB3"),
        ("not 1 == 2 and (none or 'x')", "x"),
        ("'}}' if 'b' not in ['a'] else 'no'", "}}"),
        ("none | default('it\\'s') ~ ['p', \"q\"][1]", "it'sq"),
        ("'abc' | length >= 3", "True"),
    ],
)
def test_evaluates_template_expressions(expression, text):
    assert (
        compile_template("{{ " + expression + " }}" + EMPTY_LOOP_TEMPLATE)([]).text
        == text
    )


def test_folds_constants_and_eliminates_dead_branches():
    source = "a{{ b ~ 'c' }}{% if flag and x %}never{% elif 1 < 2 %}d{% endif %}{{ '' }}{{ x if b else 0 }}"
    bindings = {"b": Constant("b"), "flag": Constant(False), "x": Name("x")}
    assert fold_constants(parse(source), bindings) == (
        Output(Constant("abcd")),
        Output(Name("x")),
    )


@pytest.mark.parametrize(
    "source",
    [
        "{{ ''.__class__ }}" + EMPTY_LOOP_TEMPLATE,
        "{% for m in messages %}{{ m.content.__class__ }}{% endfor %}",
        "{{ open('file') }}" + EMPTY_LOOP_TEMPLATE,
        "{{ __builtins__ }}" + EMPTY_LOOP_TEMPLATE,
        "{{ 'a' | eval }}" + EMPTY_LOOP_TEMPLATE,
        "{{ 'a' * 1000 }}" + EMPTY_LOOP_TEMPLATE,
        "{{ '%999999999d' % 1 }}" + EMPTY_LOOP_TEMPLATE,
        "{% include 'file' %}" + EMPTY_LOOP_TEMPLATE,
        "{% for m in messages %}" + EMPTY_LOOP_TEMPLATE + "{% endfor %}",
        "{% if true %}" + EMPTY_LOOP_TEMPLATE,
        EMPTY_LOOP_TEMPLATE + "{{ unclosed",
        "no loop",
    ],
)
def test_rejects_unsafe_or_invalid_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source)(MESSAGES)


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("<|\\n\n>a"))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    message = ChatFormat(openers=("<|", "<<")).message(text, text)
    assert unescape(message["role"]) == unescape(message["content"]) == text
    assert (
        "<|" not in message["content"]
        and "<<" not in message["content"]
        and "\n" not in message["role"]
    )
