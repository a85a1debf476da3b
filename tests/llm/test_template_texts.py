"""Near duplicates among texts made from one template."""

import pytest

from rowsmith.llm import jaccard


def made_up(k):
    """The 70 words of a template, and as many that no other text has."""
    return " ".join([f"notice{i}" for i in range(70)] + [f"own{k}x{i}" for i in range(62)])


@pytest.mark.parametrize("tile", [jaccard.TILE_SHINGLES, 20_000])
def test_texts_that_only_share_a_template_are_not_compared(spark, tile, monkeypatch):
    rows = [(k, made_up(k)) for k in range(600)]
    rows += [(1000 + k, made_up(k) + " and a few more words") for k in range(0, 600, 200)]
    compared = []
    places = jaccard.tile_places

    def watched(members):
        compared.append(members.count())
        return places(members)

    monkeypatch.setattr(jaccard, "TILE_SHINGLES", tile)
    monkeypatch.setattr(jaccard, "tile_places", watched)
    got = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: k % 1000 for k, _ in rows}
    # Together in one tile if they fit there; else only those with a near copy are left.
    assert compared[0] > 500 if tile > 20_000 else compared == [6]
