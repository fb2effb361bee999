"""Small hand-made raw tables with known answers (all rows are made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from lapsewatch.sources import schemas


def _d(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def hand_tables(spark):
    """Seven accounts of five persons and eight orders exercising repeats, split
    payments, review fan-out, missing children, a bad date and an unknown account."""
    shoppers = [("c1", "u1"), ("c2", "u1"), ("c3", "u2"), ("c4", "u3"), ("c5", "u4"), ("c6", "u5"), ("c7", "u5")]
    purchases = [
        ("o1", "c1", "delivered", "2018-01-01 23:00:00"),
        ("o1", "c1", "delivered", "2018-01-01 23:00:00"),
        ("o2", "c2", "delivered", "2018-03-01 10:00:00"),
        ("o3", "c3", "delivered", "2018-02-10 12:00:00"),
        ("o4", "c4", "delivered", "2018-03-10 08:00:00"),
        ("o5", "c5", "delivered", "2018-01-15 09:00:00"),
        ("o6", "c6", "canceled", "2018-04-01 00:00:00"),
        ("o7", "c7", "delivered", "not-a-date"),
        ("o8", "c9", "delivered", "2018-03-12 01:00:00"),
    ]
    lines = [("o1", 1, 50, 5), ("o1", 2, 30, 5), ("o1", 2, 30, 5), ("o2", 1, 100, 20), ("o3", 1, 200, 15),
             ("o5", 1, 40, 8), ("o8", 1, 60, 6)]
    payments = [("o1", 1, 60), ("o1", 2, 30), ("o2", 1, 120), ("o2", 1, 120), ("o3", 1, 215), ("o5", 1, 48),
                ("o8", 1, 66)]
    reviews = [("r1", "o1", 5.0), ("r2", "o2", 2.0), ("r3", "o3", 1.0), ("r4", "o3", 4.0), ("r5", "o5", None),
               ("r6", "o6", 5.0), ("r7", "o7", 5.0)]
    return {
        "shoppers": spark.createDataFrame([(c, u, "01001", "city", "SP") for c, u in shoppers], schemas.SHOPPERS),
        "purchases": spark.createDataFrame([(o, c, s, t, None, None, None, "2018-05-01 00:00:00")
                                            for o, c, s, t in purchases], schemas.PURCHASES),
        "order_lines": spark.createDataFrame([(o, i, "p1", "s1", None, _d(p), _d(f)) for o, i, p, f in lines],
                                             schemas.ORDER_LINES),
        "order_payments": spark.createDataFrame([(o, s, "credit_card", 1, _d(v)) for o, s, v in payments],
                                                schemas.ORDER_PAYMENTS),
        "order_reviews": spark.createDataFrame([(r, o, s, None, None, None, None) for r, o, s in reviews],
                                               schemas.ORDER_REVIEWS),
        "catalog": spark.createDataFrame([("p1", None, 1, 1, 1, 1, 1, 1, 1)], schemas.CATALOG),
    }


# person: recency, frequency, monetary, avg_order_value, avg_review_score, tenure, items, freight, repeat
HAND_FEATURES = {
    "u1": (11, 2, 210.0, 105.0, 3.5, 70, 1.5, 15.0, 1),
    "u2": (30, 1, 430.0, 215.0, 2.5, 30, 1.0, 15.0, 0),
    "u3": (2, 1, 0.0, 0.0, 3.5, 2, None, None, 0),
    "u4": (56, 1, 48.0, 48.0, 4.5, 56, 1.0, 8.0, 0),
}
