"""Pages, archives and conversations, on made-up rows."""

import gzip
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from dropmart.llm import conversations, extraction, warc
from dropmart.llm.conversations import PART_TURNS, render_conversations
from tests.conftest import data_dir

CHAT = "conv_id bigint, turn bigint, role string, text string"

PAGE = ("<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy now and save</div><article><h1>Head &amp; line</h1><p>First  <b>bold</b>\n text.<p>Last."
        "<form>Name</form><div id=comments>Nice one</div></article><footer>Imprint of the site</footer></body></html>")


def test_main_text(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<p>no markup of an article", "x")], "page_id bigint, html string, text string")
    got = {r["page_id"]: r["text"] for r in extraction.extract_main_text(pages).collect()}
    assert got == {1: "Head & line\nFirst bold text.\nLast.", 2: "", 3: "", 4: "no markup of an article"}


def test_short_blocks_at_the_ends_stay():
    page = "<body><header>Name of the site</header><article><header><h1>One</h1></header><p><b>Two</b><p>{}</p><ul><li><b>Three</b></li></ul></article></body>"
    weights = extraction.learn_weights([page.format("some more words")])
    assert extraction.main_text(page.format("x " * 50 + "x"), weights) == "One\nTwo\n" + "x " * 50 + "x\nThree"


def test_wrappers_named_like_asides_keep_the_article():
    weights = extraction.learn_weights([PAGE])
    text = "word " * 30 + "end"
    side = "<div class=sidebar>Most read</div>"
    for page in (f"<div class='content has-sidebar'><article><p>{text}</p></article>{side}</div>", f"<main><div class='content has-sidebar'><p>{text}</p>{side}</div></main>",
                 f"<article class='post comments-open'><p>{text}</p>{side}</article>", f"<form id=aspnetForm><div><p>{text}</p></div>{side}</form>",
                 f"<article><p>{text}</p></article><div id=comments>{'<article class=comment>So nice to read</article>' * 20}</div>"):
        assert extraction.main_text(f"<body><nav>Home</nav>{page}</body>", weights) == text


def test_scoring_finds_the_text():
    # Made-up pages: the site's name and imprint are plain elements, and readers write under a name that no list has.
    text = "word " * 30 + "end"
    page = "<body><div>Name of the site</div>{}<section class=letterbox><p>" + "So nice to read. " * 20 + "</p></section><div>Imprint of the site</div></body>"
    labelled = [page.format(f"<div class=page><article><h1>Title {i}</h1><p>{text}</p><p>{text}</p></article></div>") for i in range(5)]
    weights, names = extraction.learn_weights(labelled), extraction.learn_outside_names(labelled)
    assert names == {"letterbox"}
    stats = "<table class=search-stats><tr><td>Found</td></tr></table>"
    for body in (f"<article><h1>Title</h1><p>{text}</p>{stats}<p>{text}</p></article>", f"<h1>Title</h1><p>{text}</p>{stats}<p>{text}</p>"):
        assert extraction.main_text(page.format(body), weights, names) == f"Title\n{text}\nFound\n{text}"
    everything = extraction.text_blocks(extraction.without_asides(extraction.tokens(page.format(f"<h1>Title</h1><p>{text}</p>")), names))
    assert everything == ["Name of the site", "Title", text, "Imprint of the site"]  # without scores
    parts = f"<article><p>{text}</p></article><article><p>{text}</p></article>"
    assert extraction.main_text(f"<div>Site</div>{parts}<section class=responses>Nice</section>", weights, names) == f"{text}\n{text}"


def test_articles_are_found_without_their_marks(spark):
    pages = [r["html"] for r in spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet").select("html").filter("html LIKE '%<article>%'").collect()]
    learned_from, held_out = pages[::2], pages[1::2]
    weights, names = extraction.learn_weights(learned_from), extraction.learn_outside_names(learned_from)
    unmarked = [page.replace("<article>", "").replace("</article>", "") for page in held_out]
    right = sum(extraction.main_text(a, weights, names) == extraction.main_text(b, weights, names) for a, b in zip(unmarked, held_out))
    assert right >= 0.95 * len(held_out)


def test_archive_records(spark):
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=iso-8859-1\r\n\r\n<p>caf\xe9</p><script>x</script>"
    image = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"
    rows = [("<urn:uuid:1>", "http://a", "2024-01-01", bytearray(response)), ("<urn:uuid:2>", None, None, None), ("<urn:uuid:3>", "http://b", None, bytearray(image))]
    got = warc.derive_records(spark.createDataFrame(rows, "warc_record_id string, warc_target_uri string, warc_date string, block binary")).collect()
    assert sorted((r["warc_refers_to"], r["warc_type"]) for r in got) == [("<urn:uuid:1>", "conversion"), ("<urn:uuid:1>", "metadata"), ("<urn:uuid:2>", "metadata"), ("<urn:uuid:3>", "metadata")]
    text = next(r for r in got if r["warc_type"] == "conversion")
    about = next(r for r in got if r["warc_refers_to"] == "<urn:uuid:1>" and r["warc_type"] == "metadata")
    assert text["block"] == "café" and text["content_length"] == 5 and text["warc_concurrent_to"] == about["warc_record_id"]
    assert "source-header-content-type: text/html; charset=iso-8859-1\r\n" in about["block"]
    assert warc.digest(response) in about["block"]


def test_encoded_responses():
    page = b"<p>one</p><p>two</p>"
    chunked = lambda data: b"".join(b"%x;x=1\r\n%b\r\n" % (len(c), c) for c in (data[:7], data[7:], b""))
    packed = gzip.compress(page[:10]) + gzip.compress(page[10:])
    text = lambda payload, **headers: warc.plain_text({name.replace("_", "-"): value for name, value in headers.items()}, payload)
    assert text(chunked(page), transfer_encoding="chunked") == "one\ntwo"
    assert text(chunked(packed), transfer_encoding="chunked", content_encoding="gzip") == "one\ntwo"
    assert text(packed, transfer_encoding="chunked", content_encoding="gzip") == "one\ntwo"  # stored joined
    assert text(zlib.compress(page)[2:-4], content_encoding="deflate") == "one\ntwo"
    assert text(page, content_encoding="br") is None
    assert text(page, content_encoding="gzip") is None


def test_longest_conversations_stay(spark):
    # Made-up turns: 2 continues 1, 3 repeats 2, 4 differs in a role, 5 has nulls, 6 is long.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes"), (2, 1, "assistant", "yes"), (3, 0, "user", "hi"), (3, 1, "assistant", "yes"),
             (4, 0, "system", "hi"), (5, None, None, None), *((6, i, "user", f"t{i}") for i in range(2000)), *((7, i, "user", f"t{i}") for i in range(1500))]
    got = conversations.render_conversations(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert sorted((r["conv_id"], r["part"], r["n_turns"]) for r in got) == [(2, 0, 2), (4, 0, 1), (5, 0, 1), (6, 0, 2000), (6, 1, 2000)]
    assert next(r["text"] for r in got if r["conv_id"] == 2) == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"


def test_long_conversations_are_parted_by_places(spark):
    # Turns made up for the test; their numbers have gaps and cross a multiple of the part's length.
    few = [(1, 1023, "user", "a"), (1, 1024, "assistant", "b")]
    many = [(2, 7 * i, "user", f"t{i}") for i in range(PART_TURNS + 5)]
    beginning = [(3, i, "user", f"t{i}") for i in range(PART_TURNS + 2)]
    found = {(r["conv_id"], r["part"]): r for r in render_conversations(spark.createDataFrame(few + many + beginning, CHAT)).collect()}
    said = lambda rows: "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in rows)
    assert {k: r["text"] for k, r in found.items()} == {(1, 0): said(few), (2, 0): said(many[:PART_TURNS]), (2, 1): said(many[PART_TURNS:])}
    assert found[2, 1]["n_turns"] == len(many)


def test_null_role_differs_from_null_text(spark):
    # Made-up turns.
    rows = [(1, 0, None, "user"), (2, 0, "user", None), (3, 0, None, None), (4, 0, "user", None)]
    assert sorted(r["conv_id"] for r in render_conversations(spark.createDataFrame(rows, CHAT)).collect()) == [1, 2, 3]
    assert render_conversations(spark.createDataFrame([], CHAT)).collect() == []


def test_conversations_match_a_plain_search(spark):
    chats = spark.read.parquet(f"{data_dir('odd')}/conversations.parquet")
    said = defaultdict(set)
    for r in chats.collect():
        said[r["conv_id"]].add((r["turn"] is not None, r["turn"] or 0, r["role"], r["text"]))
    # Turns that share a number have no order of their own, so conversations with such turns are left out here.
    plain = {c: [t[2:] for t in sorted(turns, key=lambda t: t[:2])] for c, turns in said.items() if len({t[:2] for t in turns}) == len(turns)}
    chats = chats.filter(F.col("conv_id").isin([c for c in plain if c is not None]))
    plain.pop(None, None)
    beginnings, whole = set(), {}
    for c, turns in plain.items():
        beginnings |= {tuple(turns[:n]) for n in range(1, len(turns))}
        whole[tuple(turns)] = min(c, whole.get(tuple(turns), c))
    want = {(c, len(turns)) for turns, c in whole.items() if turns not in beginnings}
    assert {(r["conv_id"], r["n_turns"]) for r in render_conversations(chats).collect()} == want != set()
