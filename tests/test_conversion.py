"""Click-to-cart conversion at the edges of its time bound, on events built here."""


from shopstream.operators.conversion import click_to_cart


def test_click_to_cart_window_edges(spark):
    minute = 60_000
    day = "2024-01-01"
    rows = [  # mid, itemid, evid, ts (minutes after midnight)
        ("a", "1", "clickItem", 10), ("a", "1", "clickItem", 5), ("a", "1", "addCart", 35),   # 30 min after 5: converts
        ("b", "1", "clickItem", 10), ("b", "1", "addCart", 9),                               # cart before click
        ("c", "1", "clickItem", 10), ("c", "1", "addCart", 71),                              # two slots away
        ("d", "1", "clickItem", 29), ("d", "1", "addCart", 59),                              # next slot, edge
        ("e", "1", "clickItem", 10), ("e", "2", "addCart", 11),                              # other item
        ("f", None, "clickItem", 10),                                                        # no item
    ]
    df = spark.createDataFrame([(m, i, e, t * minute, day) for m, i, e, t in rows],
                               "mid string, itemid string, evid string, ts bigint, logDate string")
    out = click_to_cart(df).first()
    assert (out.logDate, out.click_pairs, out.converted) == (day, 5, 2)
