from lapsewatch.plans import offer_jobs, quarantine_jobs, review_jobs
from lapsewatch.sources.schemas import ORDER_REVIEWS
from lapsewatch.sources.tables import read_table, table_path


def test_clean_tables_fit_together_and_nothing_is_lost(spark, data_root, tmp_path):
    raw, out = f"{data_root}/odd", str(tmp_path / "out")
    rejected = {r.table_name: r.rows for r in quarantine_jobs.raw_record_quarantine(spark, raw, out)
                .groupBy("table_name").agg({"copies": "sum"}).toDF("table_name", "rows").collect()}
    assert rejected
    for name in quarantine_jobs.PART_IDS:
        kept = read_table(spark, f"{out}/clean", name).count()
        assert kept + rejected.get(name, 0) == read_table(spark, raw, name).count()
    read_table(spark, raw, "shoppers").write.parquet(table_path(f"{out}/clean", "shoppers"))
    assert quarantine_jobs.raw_record_quarantine(spark, f"{out}/clean", str(tmp_path / "again")).isEmpty()


def test_words_of_reviews(spark):
    # Made-up reviews: repeated words, another script, a combining accent, a copy, one without words, one out of range.
    rows = [("a", "1", 1.0, "Late", "late LATE, broken"), ("a", "1", 1.0, "Late", "late LATE, broken"),
            ("b", "2", 5.0, "cafe\u0301", "\u0416\u0443\u043a2late"), ("c", "3", 5.0, None, "12 !"), ("d", "4", 0.0, "late", None)]
    got = review_jobs.complaint_words(review_jobs.scored_words(
        spark.createDataFrame([(i, o, s, t, m, None, None) for i, o, s, t, m in rows], ORDER_REVIEWS)))
    assert {r.word: (r.reviews, r.mean_score, r.z_score) for r in got.collect()} == {
        "late": (2, 3.0, 0.0), "broken": (1, 1.0, -1.0), "cafe\u0301": (1, 5.0, 1.0), "\u0436\u0443\u043a": (1, 5.0, 1.0)}


def test_offers_follow_the_likest_category(spark):
    baskets = spark.createDataFrame([(["a", "b"], 3), (["a", "c"], 1), (["a"], 5), (["d"], 2), ([], 4)], "bought array<string>, persons long")
    got = {tuple(r.bought): (r.offered_category, r.because_of, r.likeness) for r in offer_jobs.best_offers(baskets).collect()}
    # a has 9 buyers, b 3 and c 1.
    assert got == {("a",): ("b", "a", round(3 / 27 ** 0.5, 9)), ("a", "b"): ("c", "a", round(1 / 3, 9)),
                   ("a", "c"): ("b", "a", round(3 / 27 ** 0.5, 9))}


def test_offers_among_many_categories_equal_a_plain_search(spark):
    sets = [[f"c{i:02}", f"c{j:02}"] for i in range(12) for j in range(i + 1, 12) if (i * j) % 5 != 1]
    baskets = spark.createDataFrame([(s, 1 + k % 4) for k, s in enumerate(sets)], "bought array<string>, persons long")
    likeness = {(r.because_of, r.offered_category): r.likeness for r in offer_jobs.category_likeness(baskets).collect()}
    want = {tuple(s): min((-v, offered, because) for (because, offered), v in likeness.items() if because in s and offered not in s) for s in sets}
    got = {tuple(r.bought): (-r.likeness, r.offered_category, r.because_of) for r in offer_jobs.best_offers(baskets).collect()}
    assert got == want
