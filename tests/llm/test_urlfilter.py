"""URL verdicts against a plain version. All hosts and pages are made up for the test."""

from pyspark.sql import functions as F

from aerolog.llm import urlfilter
from aerolog.llm.urlfilter import Rule

RULES = [Rule("allow", "org"), Rule("block", "a.org", "/x"), Rule("allow", "b.a.org", "/x/y"), Rule("block", "test", "")]
URLS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "a.org/x": ("", "", None, "allow"),
    "http://A.org": ("a.org", "", None, "allow"),
    "http://A.org/": ("a.org", "/", "org/", "allow"),
    "https://www.a.org/xyz?q=/x": ("www.a.org", "/xyz", "a.org/x", "block"),
    "https://b.a.org/x/y#http://c": ("b.a.org", "/x/y", "b.a.org/x/y", "allow"),
    "https://aa.org/x": ("aa.org", "/x", "org/", "allow"),
    "ftp://É.Test?x": ("É.test", "", "test", "block"),
    "http://listed.example/page/?from=feed": ("listed.example", "/page/", None, "block"),
    "http://listed.example/page2": ("listed.example", "/page2", None, "allow"),
    "http://listed.org/page": ("listed.org", "/page", "org/", "allow"),
    "http://two\nlines.example/a\nb?c": ("two\nlines.example", "/a\nb", None, "allow"),
}


def judged(spark, listed):
    pages = spark.createDataFrame([(url, "mine", "other") for url in [*URLS, *URLS]], "url string, host string, key string")
    return urlfilter.judge(pages, RULES, spark.createDataFrame([(u,) for u in listed], "url string"))


def test_verdicts(spark):
    listed = ["https://www.listed.example:443/page", "http://listed.org/page", None, "no address"] + [f"http://other{i}.example/" for i in range(500)]
    rows = judged(spark, listed).collect()
    assert len(rows) == 2 * len(URLS)
    for row in rows:
        # The table has a column "host" already, so the new one is "host_".
        assert (row["host_"], row["path"], row["rule"], row["verdict"]) == URLS[row["url"]]
        assert (row["host"], row["key"]) == ("mine", "other")


def test_full_filters_change_no_verdict(spark, monkeypatch):
    monkeypatch.setattr(urlfilter, "MOST_BLOCKS", 1)
    listed = ["http://listed.example/page"] + [f"http://other{i}.example/" for i in range(2000)]
    rows = judged(spark, listed).collect()
    assert all((r["rule"], r["verdict"]) == URLS[r["url"]][2:] for r in rows)


def test_filter_lets_few_others_through(spark):
    def keys(name, n):
        return spark.range(n).select(F.concat(F.lit(name), F.col("id").cast("string")).alias("key"))

    blocks = 1 + 20_000 // urlfilter.URLS_PER_BLOCK
    found = urlfilter.bloom_filter(keys("in", 20_000), blocks)

    def passed(name):
        pages = keys(name, 20_000).withColumn("url", F.concat(F.lit("http://"), "key"))
        masks = [F.col(f"word{w}").bitwiseAND(m) == m for w, m in enumerate(urlfilter._masks(F.col("key")))]
        joined = pages.join(found, urlfilter._block(F.col("key"), blocks) == F.col("block"))
        return joined.where(F.forall(F.array(*masks), lambda x: x)).count()

    assert passed("in") == 20_000 and passed("out") < 0.05 * 20_000


def test_no_pages_and_no_list(spark):
    assert judged(spark, []).where("verdict = 'block' AND rule IS NULL").count() == 0
    pages = spark.createDataFrame([], "url string")
    assert urlfilter.judge(pages, RULES, pages).count() == 0
