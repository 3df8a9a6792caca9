import pytest

from hireflow.operators import cards

PAGES_SCHEMA = "page_id bigint, site string, url string, status int, fetched_at timestamp_ntz, html string"

# Invented listing markup covering the extraction rules.
BOARD_HTML = """<html><head><script>var t = "<div class='job-listing-item'><h2 class='job-title'>x</h2></div>";</script>
<!-- <div class="job-listing-item"><h2 class="job-title">Old</h2></div> --></head><body>
<ul><li>one<li>two</ul>
<div class="job-listing-items-header"><h2 class="job-title">Featured</h2></div>
<div class="job-listing-item featured">
  <h2 class="job-title"> Data <b>Engineer</b> </h2><div class="company">Alder &amp; Co</div>
  <span class="location">Europe</span><br><div class="category">Contract</div>
  <a class="job-listing-item__link" href="/jobs/1">View</a>
</div>
<div class="job-listing-item"><h2 class="job-title"></h2></div>
<div class="job-listing-item"><h2 class="job-title">\t Lead\n</h2><a class="job-listing-item__link">x</a>
<a class="job-listing-item__link" href="https://board.example/abs">y</a></div>
<div class="job-listing-item"><p>unclosed <span class="location">Berlin</span><a class="job-listing-item__link" href="https://x.example/abs">z</a></div>
</body></html>"""

RESULT_HTML = """<html><body><script>var t2 = "<td class='resultContent'></td>";</script>
<div class="resultContentWrapper"><h2 class="jobTitle">Sponsored</h2></div>
<div class="resultContent">
  <h2 class="jobTitle"><a href="/view?id=7"><span title="ignored"> Data Engineer </span></a></h2>
  <div class="company_location"><span data-testid="company-name">Birch</span><div data-testid="text-location">Austin, TX</div></div>
  <div class="metadata"><span data-testid="salary">$90,000 a year</span></div>
</div>
<div class="resultContent"><span data-testid="salary">outside any metadata block</span></div>
</body></html>"""

RESULT_OK_HTML = """<html><body><table><tr><td class="resultContent">
<h2 class="jobTitle"><a><span title="t">Line &quot;one&quot;,\ntwo</span></a></h2>
<div class="company_location"><span data-testid="company-name"> C </span><div data-testid="text-location">L</div></div>
<div class="metadata"><div data-testid="job-type">Full-time</div><div data-testid="location">Remote</div></div>
</td></tr></table></body></html>"""


@pytest.fixture
def pages(spark):
    rows = [(1, "board", "https://board.example/remote-jobs?page=1", 200, None, BOARD_HTML),
            (2, "search", "https://search.example/jobs?q=data", 200, None, RESULT_HTML),
            (3, "search", "https://search.example/jobs?q=x", 200, None, RESULT_OK_HTML),
            (4, "board", "https://board.example/404", 404, None, BOARD_HTML),
            (5, "board", "https://board.example/empty", 200, None, "<html><body>No jobs</body></html>")]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def test_board_cards_golden(pages):
    got = [tuple(r) for r in cards.board_cards(pages).orderBy("page_id", "card").collect()]
    assert got == [
        (1, 0, "Data Engineer", "Alder & Co", "Europe", "Contract", "https://board.example/jobs/1"),
        (1, 1, "", "Not specified", "Remote", "Not specified", "Not specified"),
        (1, 2, "Lead", "Not specified", "Remote", "Not specified", "Not specified"),
        (1, 3, "Not specified", "Not specified", "Berlin", "Not specified", "https://board.examplehttps://x.example/abs"),
    ]


def test_result_cards_golden(pages):
    got = [tuple(r) for r in cards.result_cards(pages).orderBy("page_id", "card").collect()]
    assert got[0] == (2, 0, " Data Engineer ", "Birch", "Austin, TX", "https://search.example/view?id=7",
                      "Not specified", "Not specified", "$90,000 a year")
    assert got[1] == (2, 1) + ("Not specified",) * 7
    assert got[2] == (3, 0, 'Line "one",\ntwo', " C ", "L", "", "Full-time", "Remote", "Not specified")


def test_strict_fails_whole_page(pages):
    got = {r.page_id for r in cards.result_cards_strict(pages).collect()}
    assert got == {3}
    failed = {r.page_id: r.incomplete_cards for r in cards.failed_result_pages(pages).collect()}
    assert failed == {2: 1}


def test_card_counts(pages):
    got = {r.page_id: (r.ok, r.board_cards, r.result_cards) for r in cards.card_counts(pages).collect()}
    assert got == {1: (True, 4, 0), 2: (True, 0, 2), 3: (True, 0, 1), 4: (False, 0, 0), 5: (True, 0, 0)}


def test_csv_with_no_cards_is_header_only(spark, scratch):
    empty = spark.createDataFrame([(1, "board", "u", 200, None, "<html></html>")], PAGES_SCHEMA)
    from hireflow.sinks.files import read_csv, write_csv
    n = write_csv(cards.board_cards(empty).drop("page_id", "card"), f"{scratch}/csv")
    assert n == 0
    import glob
    files = [f for f in glob.glob(f"{scratch}/csv/*.csv")]
    assert files and open(files[0], encoding="utf-8").read().strip() == "title,company,location,job_type,link"
    assert read_csv(spark, f"{scratch}/csv", ["title", "company", "location", "job_type", "link"]).count() == 0


def test_csv_quotes_blanks_and_empty_text(spark, scratch):
    from hireflow.sinks.files import read_csv, write_csv
    rows = [('a,b', ' lead ', 'say "hi"', 'two\nlines', '')]
    df = spark.createDataFrame(rows, "title string, company string, location string, job_type string, link string")
    write_csv(df, f"{scratch}/q")
    back = read_csv(spark, f"{scratch}/q", df.columns).collect()
    assert [tuple(r) for r in back] == rows
    import glob
    texts = [open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{scratch}/q/*.csv"))]
    data = [t for t in texts if "say" in t]
    assert len(data) == 1
    assert '"say ""hi"""' in data[0] and '"a,b"' in data[0] and data[0].rstrip("\n").endswith(',""')


def test_saved_pages_read_whole_and_extract(spark, scratch):
    from hireflow.sources.pages import read_saved_pages
    import os
    os.makedirs(f"{scratch}/pages/a")
    with open(f"{scratch}/pages/a/one.html", "w", encoding="utf-8") as f:
        f.write(BOARD_HTML)
    with open(f"{scratch}/pages/two.html", "w", encoding="utf-8") as f:
        f.write(RESULT_OK_HTML)
    pages = read_saved_pages(spark, f"{scratch}/pages")
    assert pages.count() == 2
    assert cards.board_cards(pages).count() == 4
    assert cards.result_cards(pages).count() == 1
