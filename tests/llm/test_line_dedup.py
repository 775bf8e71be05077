"""Boilerplate lines on invented web pages."""

from pyspark.sql import functions as F

from caselens.llm.line_dedup import drop_repeated_lines, page_texts


def test_repeated_lines_go_and_others_stay(spark, tmp_path):
    rows = []
    for i in range(60):
        host = ["http://a.example/x", "https://me@B.example:80/", None, "no url"][i % 4]
        html = f"<style>p{{}}</style><nav>Home &amp; more</nav><script>var t='</p>';</script><p>Page <b>{i}</b><br>often {i % 2}</p><p> </p>"
        rows.append((i, host, html + ("<p>rare</p>" if i < 8 else "")))
    rows += [(100, "http://a.example", None), (101, "http://a.example", ""), (102, "http://alone.example", "<p>Home &amp; more</p>")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    result = {r.page_id: r for r in page_texts(spark, str(tmp_path)).collect()}
    assert len(result) == 63 and result[0].host == "a.example" and result[1].host == "b.example"
    assert result[0].text == "Page 0\nrare" and (result[0].n_lines, result[0].n_dropped) == (4, 2)
    assert result[13].text == "Page 13"
    assert result[2].text.startswith("Home & more") and result[3].host is None
    assert (result[100].text, result[101].text, result[102].text) == ("", "", "Home & more")


def test_clashing_names_and_empty_tables(spark):
    pages = spark.createDataFrame([("h", ["x", "x", "y"])] * 4 + [("h", None)], "host string, lines array<string>")
    out = drop_repeated_lines(pages.withColumn("n_dropped", F.lit("old")), share=0.5).collect()
    assert sorted(r.lines or ["none"] for r in out) == [["none"]] * 5
    assert drop_repeated_lines(pages.limit(0)).count() == 0
