"""Source mixes against targets that are worked out on their own. All rows are made up for the tests."""

from __future__ import annotations

from fractions import Fraction

import pytest

from profitlens.llm.mixing import mix_sources, mixed_documents


def _targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    """Give out the whole size by weight, again and again, to the sources that are not full yet."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: at % 3 + 1 for at, name in enumerate(names)}
    full: dict = {}
    while True:
        left, open_ = sum(sizes.values()) - sum(full.values()), [name for name in names if name not in full]
        shares = {name: Fraction(left * weights[name], sum(weights[n] for n in open_)) for name in open_}
        over = [name for name in open_ if shares[name] > 3 * sizes[name]]
        if not over:
            return full | shares
        full |= {name: Fraction(3 * sizes[name]) for name in over}


@pytest.mark.parametrize("sources", ["if(id % 3 = 0, 's0', concat('s', id % 5))", "if(id % 50 = 0, null, if(id % 40 = 1, 'a', if(id % 40 = 2, 'b', 'c')))"])
def test_taken_words_come_within_one_document_of_the_target(spark, sources):
    rows = spark.range(4000).selectExpr("id doc_id", f"{sources} source", "repeat('word ', cast(5 + id % 40 as int)) text")
    named = {r["doc_id"]: r["source"] for r in rows.collect()}
    sizes: dict = {}
    taken: dict = {}
    found = mix_sources(rows).collect()
    for r in found:
        name = named[r["doc_id"]]
        sizes[name], taken[name] = sizes.get(name, 0) + r["size"], taken.get(name, 0) + r["taken"]
        assert r["size"] == 5 + r["doc_id"] % 40 and 0 <= r["taken"] <= 3 * r["size"]
    targets = _targets(sizes)
    assert all(r["target"] == pytest.approx(float(targets[named[r["doc_id"]]])) and r["source_size"] == sizes[named[r["doc_id"]]] for r in found)
    # Documents are drawn in order of size, so a source misses its target by its longest document at most.
    assert all(abs(taken[name] - target) <= 44 for name, target in targets.items())


def test_mixed_rows_keep_columns_of_any_name(spark):
    rows = spark.createDataFrame([(1, "one two three", "s", "a", "b")], "doc_id long, text string, source string, _id string, copies string")
    assert [tuple(r) for r in mixed_documents(rows).collect()] == [(1, "one two three", "s", "a", "b")]
