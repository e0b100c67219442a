"""Vocabulary terms behind the path of a URL."""

from tagsift.llm import url_filter


def test_strict_terms_count_in_query_and_fragment(spark):
    urls = ["http://a.net/find?q=porn", "http://a.net/#x%78x", "http://a.net?q=free+bets", "http://a.net/find?q=popcorn", "http://a.net/free?q=bets"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(rows).collect()}
    assert verdicts == {0: "block", 1: "block", 2: "allow", 3: "allow", 4: "allow"}
