from gwaspark.llm import url_reputation as r

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"))


def judged(spark, urls, outcomes=()):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, VERDICT string")
    known = spark.createDataFrame(list(outcomes), "url string, good int")
    return {row.page_id: row for row in r.judge_urls(pages, known, RULES).collect()}


def test_rules_cover_subdomains_and_the_longest_wins(spark):
    urls = ["http://A.Example.NET/en/x?q", "http://a.net/b", "http://a.net", "https://badnet/x", "x://example.com/de/1#t", None, "no scheme", ""]
    rows = judged(spark, urls)
    assert [rows[i].rule for i in range(8)] == ["example.net/en/", "net/", None, None, "example.com/de/", None, None, None]
    assert [rows[i].verdict for i in range(8)] == ["allow", "block", "allow", "allow", "block", "allow", "allow", "allow"]
    assert (rows[0].host, rows[0].path, rows[5].host, rows[5].path) == ("a.example.net", "/en/x", "", "")


def test_bad_hosts_are_blocked_and_few_labels_say_little(spark):
    good = [(f"http://h{i}.fine.org/{j}", 1) for i in range(5) for j in range(20)]
    bad = [(f"http://spam.farm.org/{j}", 0) for j in range(60)]
    once = [("http://h9.fine.org/1", 0), ("http://h9.fine.org/2", None)]
    rows = judged(spark, ["http://spam.farm.org/new", "http://h1.fine.org/new", "http://h9.fine.org/new", "http://new.fine.org/"], good + bad + once)
    assert [rows[i].verdict for i in range(4)] == ["block", "allow", "allow", "allow"]
    assert rows[2].good_share < rows[1].good_share


def test_empty_pages(spark):
    assert judged(spark, []) == {}


def test_titles_of_any_length_find_the_documents_they_open(spark):
    long = "A title that goes on for well over fifty characters, and then some"
    titles = {"short": "Red  apples", "long": long, "whole": "Pears", "other": "Plums", "none": ""}
    pages = spark.createDataFrame([(u, f"<title>{t}</title>") for u, t in titles.items()], "url string, html string")
    texts = ["Red apples are ripe in autumn.", "Red apples\nkeep well.", "Red apples, again", long + " more", "Pears", "No plums"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(0, 0), (1, 0), (2, 1), (3, 1), (4, 1), (5, 1)], "doc_id long, quality int")
    found = r.outcomes_by_title(pages, documents, labels).collect()
    assert sorted((row.url, row.good) for row in found) == [("long", 1), ("short", 0), ("whole", 1)]
