"""Archives, address verdicts and chat formatting on small made-up rows."""

import hashlib

from pingframe.llm.chat import escape, format_conversations, read_formatted, unescape
from pingframe.llm.url_filter import cut_name, judge_urls, segment_hosts
from pingframe.llm.warc import merge_runs, merge_sorted, read_runs, write_archives
from pingframe.session import new_run_dir


def test_archives_read_back_exactly(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 100
    rows = [(1, "http://a.example/x", long), (2, "http://b.example/", long), (3, None, None), (4, "bad url\n", "short"),
            (5, "http://a.example/x", "short"), (6, "http://a.example/a", "")]
    folder = new_run_dir(spark, "test-warc")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    merged = merge_runs(read_runs(spark, folder)).collect()
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in merged}
    payloads = {k: (text or "").encode() for k, _, text in rows}
    assert found == {k: (len(p), hashlib.sha1(p).hexdigest(), "revisit" if k == 1 else "response", 2 if k == 1 else None)
                     for k, p in payloads.items()}
    order = [(r.url_key, r.captured_at, r.page_id) for r in merged]
    assert order == sorted(order)


def test_repeated_pages_have_one_response(spark):
    rows = [(7, "http://a.example/", "x" * 1000)] * 3 + [(None, "http://a.example/", "x" * 1000)]
    folder = new_run_dir(spark, "test-warc")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = sorted((r.record_type, r.page_id or 0, r.refers_to) for r in read_runs(spark, folder).collect())
    assert found == [("response", 7, None), ("revisit", 0, 7), ("revisit", 7, 7), ("revisit", 7, 7)]


def test_an_empty_archive(spark):
    folder = new_run_dir(spark, "test-warc")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert merge_runs(read_runs(spark, folder)).count() == 0


def test_loser_tree_merges_in_order():
    runs = [[1, 4, 4, 9], [], [2, 4], [0], [3, 3, 10]]
    assert list(merge_sorted(runs, lambda x: x)) == sorted(sum(runs, []))
    assert list(merge_sorted([], lambda x: x)) == [] and list(merge_sorted([[1, 2]], lambda x: x)) == [1, 2]


def test_names_are_cut_into_words():
    words = {"cheap": 50, "flights": 20, "che": 1, "light": 30}
    assert cut_name("cheapflights", words, 101) == ["cheap", "flights"] and cut_name("", words, 101) == []


def test_hosts_are_cut_alike_in_a_larger_corpus(spark):
    rare = "donaudampfschifffahrtsgesellschaft"
    hosts = spark.createDataFrame([(f"www.{rare}shop7.example",), ("",), ("..",)], "host string")
    small = spark.createDataFrame([(f"{rare} shop example", ), (None,)], "html string")
    large = small.union(spark.range(60_000).selectExpr("repeat(concat(translate(string(id), '0123456789', 'abcdefghij'), ' '), 3)"))
    for texts in (small, large):
        found = {r.host: r.host_words for r in segment_hosts(hosts, texts, "html").collect()}
        assert rare in found[f"www.{rare}shop7.example"] and "shop" in found[f"www.{rare}shop7.example"]


def test_the_model_learns_from_both_verdicts_and_ignores_rule_words(spark):
    # Addresses made up for the test.
    urls = ([f"http://cheappills{i}.net/es/buy" for i in range(20)] + [f"http://citynews{i}.com/today" for i in range(20)]
            + ["http://cheappills.org/buy", "http://citynews.net/today", "http://cheappills.net/buy"])
    pages = spark.createDataFrame([(i, u, "cheap pills city news") for i, u in enumerate(urls)], "page_id long, url string, html string")
    verdicts = {r.url: r.verdict for r in judge_urls(pages).collect()}
    assert [verdicts[u] for u in urls[40:]] == ["block", "allow", "block"] and len(verdicts) == 43
    assert judge_urls(pages.limit(0)).count() == 0


def test_rules_decide_before_the_model(spark):
    urls = ["http://www.EXAMPLE.com/en/1", "http://example.com/en/1", "http://x.com/q?a://b", "ftp://a.net/es/", "a.net/es/",
            None, "http://notexample.com/en/", "http://net/fr/#top"]
    pages = spark.createDataFrame([(i, u, "some words", "x") for i, u in enumerate(urls)],
                                  "page_id long, url string, html string, host string")
    rows = {r.page_id: (r.host_, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert rows[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert rows[1][2:] == ("example.com/en/", "block") and rows[2] == ("x.com", "/q", "com/", "allow")
    assert rows[3][2:] == ("net/es/", "block") and rows[4][:3] == rows[5][:3] == ("", "", None)
    assert rows[6][2:] == ("com/", "allow") and rows[7][2:] == ("net/fr/", "block")


def test_control_strings_survive():
    for text in [r"\### Assistant: </turn> ok", "####", "\\", "<</turn>\n### user: x", ""]:
        assert unescape(escape(text)) == text


def test_events_fold_into_final_messages(spark):
    # A chat log made up for the test: a regenerated answer and an edited question.
    tricky = r"\### Assistant: </turn> ok"
    log = [(1, 2, 5, "delta", None, "draft"), (1, 2, 4, "open", "assistant", None), (1, 2, 6, "regenerate", None, None),
           (1, 2, 7, "delta", None, tricky[:5]), (1, 2, 8, "delta", None, tricky[5:]), (1, 1, 1, "open", "user", None),
           (1, 1, 2, "delta", None, "hwo"), (1, 1, 3, "edit", None, "how?"), (2, 1, 1, "open", None, None),
           # Null and large conversation ids.
           *[(k, 1, seq, kind, "assistant", part) for k in (None, 9007199254740993) for seq, kind, part in
             ((1, "open", None), (2, "delta", "a"), (3, "delta", "b"))]]
    events = spark.createDataFrame(log, "conv_id long, message long, seq long, kind string, role string, text string")
    rows = {r.conv_id: r for r in read_formatted(format_conversations(events)).collect()}
    said = f"user\nhow?\nassistant\n{tricky}\n".encode()
    assert (rows[1].n_turns, rows[1].turns_sha256) == (2, hashlib.sha256(said).hexdigest())
    assert (rows[1].loss_chars, rows[1].loss_sha256) == (len(tricky), hashlib.sha256(tricky.encode()).hexdigest())
    assert rows[2].n_turns == 1 and rows[2].loss_chars == 0
    assert [(rows[k].n_turns, rows[k].loss_chars) for k in (None, 9007199254740993)] == [(1, 2), (1, 2)] and len(rows) == 4
    assert read_formatted(format_conversations(events.limit(0))).count() == 0
