"""Specifications, finalization and quarantine on small rows made up for the tests."""

from __future__ import annotations

from bazaarspark.operators.catalog import product_specifications
from bazaarspark.streaming.payments import decode_events, unusable


def test_specifications_of_both_forms(spark):
    texts = [
        '[{"key": "Size", "value": 1.50}, {"key": null, "value": "x"}, 7, {"key": "Size", "value": 1.50}]',
        ' {"a": 1, "a": true, " b ": null}', '[{"key": "cut', "[]", "{}", "3", None,
        '[{"key": "Box", "value": {"w": 10}}, {"key": "Text", "value": "{1}"}]', '{"Sizes": [1.25, "2"]}',
    ]
    products = spark.createDataFrame(list(enumerate(texts)), "id long, specifications string")
    out = product_specifications(products)
    assert {tuple(r) for r in out["result"].collect()} == {(0, "Size", "1.50"), (1, "a", "true"), (1, " b ", None),
                                                           (7, "Box", '{"w":10}'), (7, "Text", "{1}"), (8, "Sizes", '[1.25,"2"]')}
    assert out["result"].count() == 6
    assert [r.product_id for r in out["unreadable"].collect()] == [2]
