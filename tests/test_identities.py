"""People with equal or nearly equal names, against a comparison of all of them. All names are made up for the tests."""

import random
import unicodedata

from retailfold.operators.links import linked_groups
from retailfold.plans import identities
from retailfold.sources import tables
from retailfold.sources.schemas import PEOPLE


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[i + (len(a) == len(b)) :] == b[i + 1 :]


def compared(rows, min_length=12):
    """(person_id, group_id, people) by comparing every name with every other."""
    names = {i: " ".join(unicodedata.normalize("NFKC", n or "").lower().split()) for i, n in rows}
    names = {i: n for i, n in names.items() if n}
    group = {i: i for i in names}
    distinct = sorted({n: i for i, n in sorted(names.items(), reverse=True)}.items())
    first = dict(distinct)
    links = [(first[n], i) for i, n in names.items()]
    links += [(i, j) for n, i in distinct for m, j in distinct if min(len(n), len(m)) >= min_length and one_edit(n, m)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    return sorted((i, g, sizes[g]) for i, g in group.items() if sizes[g] > 1)


def test_equals_comparing_everyone(spark):
    rng = random.Random(5)
    base = ["Maria Fernandez", "Ｍａｒｉａ  Fernandez ", "John Smith", "john smith", "Jon Smith", "ﾀﾅｶ ﾊﾅｺ ｻﾝ ﾃﾞｽ ﾖ", "タナカ ハナコ サン デス ヨ", None, "", " 　", "Aaaaaaaaaaaa", "Aaaaaaaaaaaaa"]
    for _ in range(150):
        name = list(rng.choice(["anna katharina berg", "abababababab", "x" * 12, "Zoë Müller-Lüdens"]))
        for _ in range(rng.randint(0, 3)):
            name[rng.randrange(len(name)) : rng.randrange(len(name))] = rng.choice(["", "a", "b", "é"])
        base.append("".join(name))
    rows = list(enumerate(base)) + [(3, "john smith")] * 3
    people = spark.createDataFrame([(i, n, None) for i, n in rows], PEOPLE)
    assert sorted(map(tuple, identities.duplicate_people(people).collect())) == compared(rows)


def test_people_and_their_keys_are_not_broadcast(spark):
    rows = [(i, f"anna katharina ber{c}", None) for i, c in enumerate("gklm")]
    people = spark.createDataFrame(rows, PEOPLE)
    names = tables.materialize(people.selectExpr("id AS first", "name"))
    for df in (identities.near_names(names), identities.duplicate_people(people)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert next(line for line in plan.splitlines() if "Join" in line).split("[")[0].endswith("SortMergeJoin ")


def test_real_table(spark, sf0001):
    people = tables.people(spark, sf0001)
    rows = [(r.id, r.name) for r in people.collect()]
    assert sorted(map(tuple, identities.duplicate_people(people.union(people)).collect())) == compared(rows)


def test_long_chains_are_one_group(spark):
    links = [(i + 1, i) for i in range(50)] + [(70, 90), (80, 90), (5, 5)]
    found = {r["node"]: r["group"] for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(51), 0) | dict.fromkeys((70, 80, 90), 70)
