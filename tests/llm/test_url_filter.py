import re
from collections import Counter

from pyspark.sql import functions as F

from minutewise.llm.url_filter import RULE_SCHEMA, bloom_filter, judge_urls, may_be_listed, possibly_listed
from minutewise.llm.literals import long_array
from minutewise.session import write_table

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/f", "block"), ("odd.net", "", "allow")]
URLS = [
    None, "", "no address", "http://", "https://example.com", "http://EXAMPLE.com/en/1?x=/", "http://www.example.com/en/2",
    "http://a.www.example.com/en/", "http://notexample.com/en/", "ftp://x.net/es", "ftp://x.net/es/", "http://x.net/fr/1#top",
    "http://odd.net/es/1", "http://odd.net", "http://x.org/a/?utm_source=feed", "http://www.x.org/a", "http://x.org/b",
    "http://y.org/?q=://z.com/", "//:http://x.com/\n/en/", "http://é.NET/fr/É", "http://x.net/fr/1#top",
]
LISTED = ["https://x.org/a/#part", "http://y.org/?q=://z.com/", None]


def split(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")


def best_rule(host, path):
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return max(fits)[2:] if fits else (None, None)


def test_rules_and_lists(spark, sf001):
    pages = [(i, u) for i, u in enumerate(URLS)] + [(None, URLS[5]), (None, URLS[5])]
    pages += [tuple(r) for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").collect()]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, verdict string")
    listed = spark.createDataFrame([(u,) for u in LISTED], "url string")
    found = judge_urls(frame, spark.createDataFrame(RULES, RULE_SCHEMA), listed).collect()
    by_list = {"http://x.org/a/?utm_source=feed", "http://www.x.org/a", "http://y.org/?q=://z.com/"}
    expected = Counter()
    for page_id, url in pages:
        rule, verdict = best_rule(*split(url))
        expected[(page_id, *split(url), rule, verdict or ("block" if url in by_list else "allow"))] += 1
    assert Counter(tuple(r)[:5] for r in found) == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], "url string")
    rules = spark.createDataFrame([], RULE_SCHEMA)
    pages = spark.createDataFrame([(1, "http://x.com/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, rules, none).collect()] == ["allow"]
    assert judge_urls(pages.where("false"), rules, none).count() == 0


def test_the_filter_passes_every_listed_key_and_few_others(spark):
    keys = spark.range(4000).selectExpr("concat('key', id) as key")
    blocks = 128
    passed = keys.select(may_be_listed(keys.key, long_array(bloom_filter(keys.where("substr(key, -1) < '5'"), blocks)), blocks)
                         .alias("may"), keys.key.substr(-1, 1).alias("last"))
    counts = {(r["last"] < "5", r.may): r["count"] for r in passed.selectExpr("last", "may").groupBy("last", "may").count().collect()}
    assert (True, False) not in counts
    assert passed.where("may AND last >= '5'").count() < 40


def test_a_filter_of_many_keys_stays_out_of_the_plan(spark, tmp_path, capsys):
    listed = write_table(spark.range(0, 400_000, 2).withColumnRenamed("id", "key"), str(tmp_path / "keys"))
    passed = possibly_listed(spark.range(400_000), F.col("id"), listed)
    assert passed.where("id % 2 = 0").count() == 200_000
    assert passed.where("id % 2 = 1").count() < 20_000
    passed.explain(True)
    assert len(capsys.readouterr().out) < 100_000
