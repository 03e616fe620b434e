"""E-mail identity groups against a plain union-find over the raw rows."""

from __future__ import annotations

from starmart import jobs
from tests.conftest import data


def test_identity_groups_match_union_find(spark):
    src = data("odd")
    raw = spark.read.parquet(f"{src}/users.parquet").select("user_id", "user_email").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in raw:
        if r.user_id is None:
            continue
        find(r.user_id)
        email = (r.user_email or "").strip(" ").lower()
        if not email:
            continue
        if email in owner:
            a, b = find(owner[email]), find(r.user_id)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            owner[email] = r.user_id
    size = {}
    for x in parent:
        size[find(x)] = size.get(find(x), 0) + 1
    want = {x: (find(x), size[find(x)]) for x in parent}
    got = {r.user_id: (r.group_id, r.group_size) for r in jobs.user_identity_groups(spark, src).collect()}
    assert got == want
