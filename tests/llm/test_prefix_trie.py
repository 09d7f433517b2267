import hashlib
import random
from collections import Counter, defaultdict

import pytest

from paymart.llm.corpus import CONVERSATIONS_SCHEMA, read_conversations
from paymart.llm.plans import trie_digests
from paymart.llm.prefix_trie import prefix_trie
from paymart.session import create_local_dataframe
from tests.llm import corpora
from tests.support import bag, read_table_rows, tuples


def group_conversations(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    sorted_turns = sorted(
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    )
    conversations = defaultdict(list)
    for conv_id, _, _, role, text in sorted_turns:
        conversations[conv_id].append((role, text))
    return dict(conversations)


def expected_nodes(conversations: dict[int, list]) -> Counter:
    """Build a reference trie one turn at a time and return its nodes with subtree totals aggregated bottom-up."""
    nodes, children = {}, defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        parent = None
        for depth, turn in enumerate([("", ""), *turns]):
            if (parent, turn) not in nodes:
                num_words = len(corpora.words_of(turn[1]))
                nodes[parent, turn] = {
                    "id": (conv_id, depth),
                    "parent": parent,
                    "words": num_words,
                    "n": 0,
                    "ends": [],
                }
                children[parent].append(nodes[parent, turn])
            node = nodes[parent, turn]
            node["n"] += 1
            parent = node["id"]
        node["ends"].append(str(conv_id))
    rows = Counter()
    for node in reversed(nodes.values()):
        child_nodes = children[node["id"]]
        node["leaves"] = sum(child["leaves"] for child in child_nodes) or 1
        node["saved"] = (
            sum(child["saved"] for child in child_nodes)
            + (node["n"] - 1) * node["words"]
        )
        ends_digest = hashlib.sha256(",".join(node["ends"]).encode()).hexdigest()
        parent_conv_id = node["parent"] and node["parent"][0]
        rows[
            *node["id"],
            parent_conv_id,
            node["n"],
            len(child_nodes),
            node["leaves"],
            node["saved"],
            ends_digest,
        ] += 1
    return rows


def branching_turns() -> list[tuple]:
    """Generate synthetic conversations that each extend a prefix of an earlier one, plus many duplicates."""
    rng, conversations = random.Random(0), [
        [("user", f"step {step}") for step in range(70)]
    ]
    for _ in range(200):
        base_turns = rng.choice(conversations)
        texts = rng.choices(["yes", "no more", ""], k=rng.randrange(5))
        new_turns = [(rng.choice(["user", "assistant"]), text) for text in texts]
        conversations.append(base_turns[: rng.randint(0, len(base_turns))] + new_turns)
    conversations += [[("user", "same"), ("assistant", "as ever")]] * 100 + [
        [("us", "ersame")],
        [("user", "Same")],
    ]
    return [
        (7 * n - 90, turn, *message)
        for n, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]


def test_prefix_trie_matches_reference(corpus):
    spark, corpus_dir, _ = corpus
    conversations = group_conversations(
        [tuple(row.values()) for row in read_table_rows(corpus_dir, "conversations")]
    )
    trie = prefix_trie(
        corpora.with_clashing_columns(read_conversations(spark, corpus_dir))
    )
    assert bag(trie_digests(trie)) == expected_nodes(conversations)


@pytest.mark.parametrize(
    ("session", "block_turns"), [("spark", 1), ("cramped", 3), ("spark", 100)]
)
def test_branches_within_and_across_blocks(request, session, block_turns):
    spark = request.getfixturevalue(session)
    rows = branching_turns()
    empty_conversations_df = create_local_dataframe(
        spark, [(-500,), (1,), (None,)], "conv_id bigint"
    )
    trie = prefix_trie(
        create_local_dataframe(spark, rows, CONVERSATIONS_SCHEMA),
        empty_conversations_df,
        block_turns,
    )
    assert bag(trie_digests(trie)) == expected_nodes(
        {-500: [], 1: []} | group_conversations(rows)
    )


def test_conversations_can_be_reconstructed_from_terminal_nodes(spark):
    turns_df = create_local_dataframe(spark, branching_turns(), CONVERSATIONS_SCHEMA)
    trie = prefix_trie(turns_df)
    nodes = {
        node: rest
        for node, *rest in tuples(
            trie.with_turns(turns_df).select("node", "parent", "role", "text")
        )
    }

    def reconstruct_turns(node: str) -> list[tuple]:
        parent, role, text = nodes[node]
        return [*reconstruct_turns(parent), (role, text)] if parent else []

    assert {
        conv_id: reconstruct_turns(node) for conv_id, node, _ in tuples(trie.ends)
    } == group_conversations(branching_turns())
    with pytest.raises(ValueError, match="at least one turn"):
        prefix_trie(turns_df, block_turns=0)
