"""The conversation trie against one built in memory. All conversations are made up for these tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from sparkfit.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def branched(rows):
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        role, text = role or "", text or ""
        digest = hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()
        if conv is not None:
            own[conv].append(((turn is not None, turn or 0), digest, (role, text)))
    own = {conv: [turn for _, _, turn in sorted(turns)] for conv, turns in own.items()}
    kept = {conv: zlib.crc32(str(conv).encode()) % 9 for conv in own}
    return {conv: own.get(conv - conv % 5, [])[:kept[conv]] + own[conv][kept[conv]:] for conv in own}


def nodes(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, found = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        size = len(path[-1][1].encode()) if path else 0
        leaves[path] = sum(leaves[child] for child in children[path]) or 1
        saved[path] = (len(members[path]) - 1) * size + sum(saved[child] for child in children[path])
        ends = ",".join(str(conv) for conv in sorted(members[path]) if len(conversations[conv]) == len(path))
        found.add((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(children[path]),
                   leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def trie(spark, rows):
    turns = conversation_trie.ordered_turns(spark.createDataFrame(rows, SCHEMA))
    return [tuple(r) for r in conversation_trie.prefix_trie(conversation_trie.with_borrowed_openings(turns)).collect()]


def made_up(seed, conversations, longest):
    rng = random.Random(seed)
    rows = [(conv, turn, rng.choice(["user", "user", None]), rng.choice(["hi", "hello é", "", None]), 0)
            for conv in rng.sample(range(3 * conversations), conversations) for turn in range(rng.randint(1, longest))]
    rows += rng.sample(rows, 10) + [(conv, None, "user", "first", 0) for conv in (0, 5, None)] + [(7, 3, "user", "a tie", 0)]
    return rows + [(10_000 + i, turn, "user", f"copy {turn}", 0) for i in range(200) for turn in range(12)]


@pytest.mark.parametrize("blocks", [1, 1 << 17])
def test_trie_equals_one_built_in_memory(spark, monkeypatch, blocks):
    monkeypatch.setattr(conversation_trie, "SKETCH_BLOCKS", blocks)  # a full sketch proves nothing and loses nothing
    monkeypatch.setattr(conversation_trie, "ID_RANGE", 16)
    rows = made_up(blocks, 300, 14)
    found = trie(spark, rows)
    assert len(found) == len(set(found)) and set(found) == nodes(branched(rows))


def test_conversations_without_turns_and_empty_tables(spark):
    alone = [(conv, 0, "user", "x" * 100_000, 0) for conv in (1, 2, 3, 4)]  # no first conversation to borrow from
    assert set(trie(spark, alone)) == nodes(branched(alone))
    assert trie(spark, []) == []
