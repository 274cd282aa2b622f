"""Fingerprints and groups of near copies against plain definitions."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from grantlake.llm.simhash_dedup import drop_near_copies, fingerprint, fingerprint_links, group_near_copies
from grantlake.operators.graph import connected_components
from tests.llm.rows import documents


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest reachable index for each fingerprint."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_fingerprint_equals_definition():
    r = random.Random(3)
    texts = ["", "  ", "One", "one two", "É one\ttwo\x0bTHREE", "a a a a a"]
    texts += [" ".join(r.choices(["a", "B", "ß", " x", "yy"], k=r.randint(0, 40))) for _ in range(50)]
    assert [fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("crowded", [1024, 3])
def test_links_connect_what_brute_force_connects(spark, crowded):
    r = random.Random(crowded)
    prints = [r.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    for _ in range(400):  # chains of small changes
        x = r.choice(prints)
        for b in r.sample(range(64), r.randint(1, 4)):
            x ^= 1 << b
        prints.append(x)
    prints = sorted(set(prints))
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "print long")
    reached = {r.node: r.component for r in connected_components(fingerprint_links(frame, crowded)).collect()}
    found, expected = {}, {}
    for i, (p, g) in enumerate(zip(signed, plain_groups(prints))):
        found.setdefault(reached.get(p, p), set()).add(i)
        expected.setdefault(g, set()).add(i)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def test_groups_and_kept_documents(spark):
    base = " ".join(f"word{i}" for i in range(300))
    texts = [base, "something else entirely here", base.upper(), None, "", base + " end", "else"]
    docs = documents(spark, texts, extra="fingerprint string").repartition(3)
    docs = docs.union(docs.where("doc_id = 1"))
    prints = [plain_fingerprint(t) for t in texts]
    rows = group_near_copies(docs).collect()
    assert len(rows) == 8
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {
        (i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, plain_groups(prints)))
    }
    kept = drop_near_copies(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(plain_groups(prints)))
    assert {r.doc_id: r.text for r in kept}[0] == base
    assert group_near_copies(docs.where("false")).count() == drop_near_copies(docs.where("false")).count() == 0


def test_documents_without_id_keep_one_of_each_group(spark):
    rows = [(None, "same text of four words"), (None, "same text of four words"), (None, "quite another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text for r in drop_near_copies(docs).collect()) == ["quite another text", "same text of four words"]


def test_every_group_keeps_one_row_whatever_its_ids(spark):
    base = " ".join(f"word{i}" for i in range(300))
    longer = [f"{base} the end{i}" for i in range(1000)]
    near = next(t for t in longer if 0 < (fingerprint(t.encode()) ^ fingerprint(base.encode())).bit_count() <= 2)
    rows = [(1, "same text of four words"), (2, "same text of four words"), (1, "quite another text"),
            (3, "quite another text"), (None, base), (None, near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(r.text[:10] for r in drop_near_copies(docs).collect())
    assert kept == ["quite anot", "same text ", "word0 word"]
