import random
import re

import numpy as np
import xxhash

from statframe.llm.simhash import fingerprint, keep_one_per_component, near_duplicates, near_fingerprints

from .rows import documents, texts


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    group = dict.fromkeys(prints)
    for x in group:
        group[x] = x
    for a in list(group):
        for b in list(group):
            if a < b and (a ^ b).bit_count() <= radius and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_documents_get_their_component(spark):
    given = [*texts(), "É A b C", "É a B c", "x" * 100 + "\n" + "y"]
    prints = [plain_fingerprint(t) for t in given]
    assert prints == [fingerprint((t or "").encode()) for t in given]
    group = components(prints, 2)
    want = [(i, f"{p:016x}", min(j for j, q in enumerate(prints) if group[q] == group[p])) for i, p in enumerate(prints)]
    rows = near_duplicates(documents(spark, given)).collect()
    assert sorted(map(tuple, rows)) == want


def test_tiles_find_every_link(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    prints = {c ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(4))}) for c in centres for _ in range(12)}
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    for tile_rows in (2, 10_000):
        links = near_fingerprints(spark.createDataFrame(signed, "fp long"), 2, tile_rows).collect()
        group = {p: p for p in prints}
        for a, b in ((r.a % 2**64, r.b % 2**64) for r in links):
            assert (a ^ b).bit_count() <= 2
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
        assert group == components(sorted(prints), 2)


def test_null_ids_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "other words here")], "doc_id long, text string")
    assert sorted(((r.doc_id, r.component_id) for r in near_duplicates(rows).collect()), key=str) == [(3, 3), (3, 3), (None, 3), (None, None)]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_one_row_stays_of_each_component(spark):
    given = [(None, "a b c"), (None, "other words here"), (None, "other words here"), (3, "a b c"), (3, "and yet another text"), (3, "and yet another text"), (4, "A b c"), (5, None), (None, "")]
    rows = keep_one_per_component(spark.createDataFrame(given, "doc_id long, text string"))
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([(3, "a b c"), (3, "and yet another text"), (5, None), (None, "other words here")], key=str)
    table = documents(spark)
    kept = keep_one_per_component(table)
    assert kept.schema == table.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in near_duplicates(table).collect()})
