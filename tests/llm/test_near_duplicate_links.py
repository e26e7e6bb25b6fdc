"""Links inside a block connect the same members as all links would, and are few."""

from __future__ import annotations

import numpy as np
import pandas as pd

from revlake.llm.near_duplicates import _links_in_block


def parts(n, links):
    label = list(range(n))
    for a, b in links:
        old, new = label[a], label[b]
        label = [new if x == old else x for x in label]
    return {frozenset(i for i in range(n) if label[i] == x) for x in set(label)}


def test_links_grow_with_members_and_lose_no_connection():
    rng = np.random.default_rng(3)
    sets = []
    for family in range(4):
        base = np.arange(100) + 1000 * family
        for _ in range(60):
            own = base.copy()
            changed = rng.integers(0, 100, 4)
            own[changed] = rng.integers(10_000, 10**9, 4)
            sets.append(np.unique(own))
    n = len(sets)
    closed = set(range(5)) | {70}
    rows = [(i, i not in closed, asked, s) for asked in (False, True) for i, s in enumerate(sets) if not asked or i not in closed]
    links = _links_in_block(pd.DataFrame(rows, columns=["node", "open", "asked", "tokens"]))

    similar = [
        (i, j)
        for i in range(n) for j in range(i)
        if 9 * len(np.intersect1d(sets[i], sets[j])) >= 4 * (len(sets[i]) + len(sets[j]))
    ]
    known = [(min(closed), i) for i in closed]
    found = list(links.itertuples(index=False, name=None))
    assert set(found) <= {p for a, b in similar for p in ((a, b), (b, a))}
    assert parts(n, found + known) == parts(n, similar + known)
    assert len(similar) > 1000 and len(found) < n
