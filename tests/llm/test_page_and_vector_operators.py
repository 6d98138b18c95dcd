"""Archives, urls, page texts and vectors against brute force on small made-up rows."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tickerlake.llm import host_reputation, kmeans_tree, nn_descent, site_style_tree, warc

VECTORS = "vec_id long, embedding array<float>"


def test_archives_keep_each_payload_once(spark, scratch_dir):
    long = "WARC/1.1\r\n\r\né" * 100
    rows = [(1, "http://a/ x\n", long), (2, None, long), (3, "http://c", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/warc")
    found = {r.page_id: r for r in warc.resolve_revisits(warc.digest_payloads(warc.read_archives(spark, f"{scratch_dir}/warc"))).collect()}
    for page, _, html in rows:
        payload, row = (html or "").encode(), found[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if html == long and page != 3 else ("response", None))


def test_longest_rule_decides_before_reputation(spark):
    urls = ["http://m.Example.org/es/1", "http://example.org/en/12?x", "http://x.org", "http://x.org/", "https://a.com/de/", "notorg/", None,
            "http://bad.net/1", "http://good.net/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("http://bad.net/x", True)] * 40 + [("http://good.net/x", False)] * 40, "url string, bad boolean")
    rules = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "com/de/"))
    got = [(r.host, r.path, r.rule, r.verdict) for r in host_reputation.judge_urls(pages, outcomes, rules).orderBy("page_id").collect()]
    assert got[:5] == [("m.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
                       ("x.org", "", None, "allow"), ("x.org", "/", "org/", "allow"), ("a.com", "/de/", "com/de/", "block")]
    assert got[5][:3] == got[6][:3] == ("", "", None)
    assert [r[3] for r in got[7:]] == ["block", "allow"]


def test_main_text_leaves_out_surroundings_and_what_all_pages_share(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>Menu {0}</a></nav><header>Top</header><div>Same notice</div>"
            "<div class='x'><h1>Title&nbsp;{0}</h1><p>One <b>b</b>\n two<br>three<p>A &lt; B {0}</div>"
            "<div class='comments'>Me too {0}</div><script>var x='</p>'</script><footer>End {0}</footer></body></html>")
    rows = [(k, f"http://h/{k}", page.format(k)) for k in range(8)] + [(8, None, None), (9, "http://h/9", "")]
    found = site_style_tree.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == [f"Title {k}\n\nOne b two three\n\nA < B {k}" for k in range(8)] + ["", ""]
    assert [r.n_chars for r in found] == [len(r.text) for r in found]


def vectors(seed: int = 1):
    rng = np.random.default_rng(seed)
    rows = rng.standard_normal((300, 16))
    rows[100:160] = rows[0] + 0.12 * rng.standard_normal((60, 16))
    rows[200] = rows[201]
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16)]
    return rows.astype(np.float32), [(k, r.tolist()) for k, r in enumerate(rows.astype(np.float32))] + odd


def test_vector_links_equal_brute_force(spark):
    rows, table = vectors()
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    least = np.arange(len(rows))
    for _ in rows:
        least = np.minimum(least, np.where(near, least, 1 << 40).min(1))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in nn_descent.near_vectors(spark.createDataFrame(table, VECTORS)).collect()}
    assert got == {k: (int(near[k].sum()), int(least[k]), bool(least[k] == k)) for k in range(300)} | {k: (0, k, True) for k in range(300, 304)}


def test_links_across_two_dense_groups_are_found_without_the_audit(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "AUDITED", 1)
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((300, 64))
    a, b = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
    for k in range(40):
        rows[k] = (a if k < 20 else 0.92 * a + 0.39 * b) + 0.005 * rng.standard_normal(64)
    table = spark.createDataFrame([(k, r.tolist()) for k, r in enumerate(rows)], VECTORS)
    got = {r.vec_id: (r.n_links, r.component_id) for r in nn_descent.near_vectors(table).collect()}
    assert got == {k: (39, 0) if k < 40 else (0, k) for k in range(300)}


def test_nearest_neighbours_reach_the_recall(spark):
    rows, table = vectors(2)
    rows_df = spark.createDataFrame(table, VECTORS)
    got = kmeans_tree.nearest_neighbours(rows_df, rows_df.where(F.col("vec_id") % 20 == 0)).collect()
    products = rows.astype(float) @ rows.astype(float).T
    np.fill_diagonal(products, -np.inf)
    true = {(q, int(v)) for q in range(0, 300, 20) for v in np.argsort(-products[q], kind="stable")[:20]}
    assert len(got) == 15 * 20 and len(true & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(true)
    assert all(abs(r.score - products[r.query_id, r.vec_id]) < 1e-9 for r in got)


def test_empty_vectors_give_empty_results(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert nn_descent.near_vectors(empty).count() == 0 and kmeans_tree.nearest_neighbours(empty, empty).count() == 0


def test_one_bad_page_does_not_block_a_new_host_but_many_do_on_every_port(spark):
    labelled = [(f"http://h{k}.com/{n}", k % 2 == 1) for k in range(50) for n in range(40)] + [("http://new.com/1", True)]
    pages = spark.createDataFrame([(0, "http://new.com/2"), (1, "http://h1.com:8080/x"), (2, "http://h2.com/x"), (3, None)], "page_id long, url string")
    judged = host_reputation.judge_urls(pages, spark.createDataFrame(labelled, "url string, bad boolean"), []).orderBy("page_id").collect()
    assert [(r.host, r.verdict) for r in judged] == [("new.com", "allow"), ("h1.com:8080", "block"), ("h2.com", "allow"), ("", "allow")]


def test_a_host_leaves_its_own_labels_out_of_its_prior(spark):
    rows = [("http://a.x.com/", True)] * 9 + [("http://b.x.com/", False)] * 5 + [("http://c.y.com/", True)] * 2 + [("http://d.z.org/", False)] * 4
    outcomes = spark.createDataFrame(rows, "url string, bad boolean")
    found = {r.host: r.bad_rate for r in host_reputation.host_reputation(outcomes, outcomes).collect()}
    counts = {"a.x.com": (9, 9), "b.x.com": (0, 5), "c.y.com": (2, 2), "d.z.org": (0, 4)}
    def total(end, but=None):
        return [sum(v[i] for h, v in counts.items() if h.endswith(end) and not (but and h.endswith(but))) for i in (0, 1)]
    overall = 11.5 / 21
    table = lambda groups: spark.createDataFrame([(k, n) for k, n in groups], "k long, n long")
    strength = [host_reputation.prior_strength(table(g), overall) for g in (
        [total("com"), total("org")], [total("x.com"), total("y.com"), total("z.org")], counts.values())]
    for host, (k, n) in counts.items():
        mean, domain = overall, host[2:]
        for (bad, all_), s in zip((total(host[-3:], domain), total(domain, host), (k, n)), strength):
            mean = (bad + mean * s) / (all_ + s)
        assert abs(found[host] - mean) < 1e-9
