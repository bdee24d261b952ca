"""Plain-Python versions of the jobs, written from their definitions, for small tables.

They load whole tables into Python lists and loop; they are slow and only for checking the
Spark jobs on small inputs.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

UTC = timezone.utc


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def parse(raw):
    """(ok, doc): ok is False when the text is not exactly one JSON document."""
    try:
        return True, json.loads(raw)
    except (ValueError, TypeError, RecursionError):
        return False, None


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def line_status(raw) -> str:
    ok, doc = parse(raw)
    if not ok:
        return "malformed_json"
    return "ok" if isinstance(doc, dict) and "text" in doc else "missing_text"


def created(doc):
    s = doc.get("created_at")
    if not isinstance(s, str):
        return None
    try:
        return datetime.strptime(s, "%a %b %d %H:%M:%S %z %Y").astimezone(UTC)
    except ValueError:
        return None


def get(doc, *path):
    for p in path:
        if not isinstance(doc, dict) or p not in doc:
            return None
        doc = doc[p]
    return doc


def status_lines(lines, require_user_id=False):
    out = []
    for row in lines:
        ok, doc = parse(row["raw"])
        if not ok or not isinstance(doc, dict) or not is_int(doc.get("id")):
            continue
        if not isinstance(doc.get("user"), dict):
            continue
        if require_user_id and not is_int(doc["user"].get("id")):
            continue
        out.append((row, doc))
    return out


def current(lines):
    best = {}
    for row, doc in status_lines(lines):
        key = doc["id"]
        rank = (row["landed_at"], row["line_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, row, doc)
    return {k: (row, doc) for k, (_, row, doc) in best.items()}


def text_of(doc):
    t = doc.get("text")
    return t if isinstance(t, str) else None


def str_or_none(v):
    return v if isinstance(v, str) else None


def int_or_none(v):
    return v if is_int(v) else None


def hashtags(doc):
    tags = get(doc, "entities", "hashtags")
    if not isinstance(tags, list):
        return []
    out = []
    for t in tags:
        if isinstance(t, dict) and t.get("text") is not None:
            v = t["text"]
            out.append(v if isinstance(v, str) else json.dumps(v))
    return out


def keyword_regex(keywords):
    words = [k for k in keywords if k]
    if not words:
        return None
    return re.compile(
        r"(?<!\w)(?:" + "|".join(re.escape(w) for w in words) + r")(?!\w)", re.IGNORECASE
    )


def matches(text, keywords) -> bool:
    rx = keyword_regex(keywords)
    return rx is None or (text is not None and rx.search(text) is not None)


def clean(text):
    t = re.sub(r"https?://\S*", "", text)
    t = t.replace("\u200b", "")
    t = re.sub(r"\s+", " ", t)
    return t.strip(" ").lower()


def hour_of(ts):
    return ts.astimezone(UTC).replace(minute=0, second=0, microsecond=0)


def payload(value):
    return json.dumps(value)


# -- jobs --------------------------------------------------------------------------------------


def feed_record_classify(t):
    return [(r["line_id"], line_status(r["raw"])) for r in load(t, "feed_lines")]


def feed_reject_counts(t):
    c = Counter()
    for r in load(t, "feed_lines"):
        s = line_status(r["raw"])
        if s != "ok":
            c[(r["source_file"], s)] += 1
    return [(f, s, n) for (f, s), n in c.items()]


def feed_quarantine_trend(t):
    acc = defaultdict(lambda: [0, set()])
    for r in load(t, "feed_lines"):
        s = line_status(r["raw"])
        if s != "ok":
            a = acc[(hour_of(r["landed_at"]), s)]
            a[0] += 1
            a[1].add(r["source_file"])
    return [(h, s, n, len(f)) for (h, s), (n, f) in acc.items()]


def feed_file_manifest(t):
    acc = defaultdict(lambda: [0, 0, 0, 0, None, None])
    for r in load(t, "feed_lines"):
        a = acc[r["source_file"]]
        s = line_status(r["raw"])
        a[0] += 1
        a[1] += s == "ok"
        a[2] += s == "malformed_json"
        a[3] += s == "missing_text"
        a[4] = r["landed_at"] if a[4] is None else min(a[4], r["landed_at"])
        a[5] = r["landed_at"] if a[5] is None else max(a[5], r["landed_at"])
    return [(f, *a) for f, a in acc.items()]


def table_preview(t):
    rows = sorted(load(t, "feed_lines"), key=lambda r: r["line_id"])[:20]
    return [
        (r["line_id"], r["raw"] if len(r["raw"]) <= 20 else r["raw"][:17] + "...") for r in rows
    ]


def feed_line_dedup(t):
    best = {}
    copies = Counter()
    for r in load(t, "feed_lines"):
        copies[r["raw"]] += 1
        k = (r["landed_at"], r["line_id"])
        if r["raw"] not in best or k < best[r["raw"]]:
            best[r["raw"]] = k
    return [(k[1], raw, copies[raw]) for raw, k in best.items()]


def late_arrival_report(t, threshold=3600):
    out = []
    for row, doc in status_lines(load(t, "feed_lines")):
        c = created(doc)
        if c is None:
            continue
        d = (row["landed_at"] - c).total_seconds()
        if d > threshold:
            out.append((row["line_id"], doc["id"], c, row["landed_at"], math.floor(d)))
    return out


def limit_notice_summary(t):
    acc = {}
    for r in load(t, "feed_lines"):
        ok, doc = parse(r["raw"])
        track = get(doc, "limit", "track") if ok else None
        if not is_int(track):
            continue
        h = hour_of(r["landed_at"])
        n, m = acc.get(h, (0, None))
        acc[h] = (n + 1, track if m is None else max(m, track))
    return [(h, n, m) for h, (n, m) in acc.items()]


def statuses_flatten(t):
    out = []
    for sid, (row, doc) in current(load(t, "feed_lines")).items():
        user = doc["user"]
        out.append(
            (
                sid,
                created(doc),
                int_or_none(user.get("id")),
                str_or_none(user.get("screen_name")),
                text_of(doc),
                str_or_none(doc.get("lang")),
                int_or_none(doc.get("in_reply_to_status_id")),
                int_or_none(get(doc, "retweeted_status", "id")),
                hashtags(doc),
                row["line_id"],
                row["landed_at"],
            )
        )
    return out


def status_payload_encode(t):
    return [(sid, payload(doc["text"]) if "text" in doc else None)
            for sid, (row, doc) in current(load(t, "feed_lines")).items()]


def keyword_filter(t, keywords=("iot",)):
    return [
        (sid, text_of(doc))
        for sid, (row, doc) in current(load(t, "feed_lines")).items()
        if text_of(doc) is not None and matches(text_of(doc), keywords)
    ]


def language_filter(t, languages=("en",)):
    return [
        (sid, doc.get("lang"))
        for sid, (row, doc) in current(load(t, "feed_lines")).items()
        if isinstance(doc.get("lang"), str) and doc["lang"] in languages
    ]


def _rules(t):
    out = []
    for r in load(t, "track_rules"):
        if r["active"] is not True:
            continue
        kw = r["keyword"].strip()
        if not kw:
            continue
        langs = r["languages"]
        langs = None if not langs else {x.lower() for x in langs if x is not None}
        out.append((r["rule_id"], r["keyword"], kw.split(), langs))
    return out


def track_rule_matches(t):
    out = []
    rules = _rules(t)
    for sid, (row, doc) in current(load(t, "feed_lines")).items():
        text = text_of(doc)
        if text is None:
            continue
        lang = str_or_none(doc.get("lang"))
        for rule_id, kw, words, langs in rules:
            if langs is not None and (lang is None or lang.lower() not in langs):
                continue
            if all(matches(text, [w]) for w in words):
                out.append((sid, rule_id, kw))
    return out


def keyword_rule_hit_rates(t):
    n = sum(1 for _, (row, doc) in current(load(t, "feed_lines")).items() if text_of(doc) is not None)
    hits = Counter(rule for _, rule, _ in track_rule_matches(t))
    return [(rid, kw, hits[rid], hits[rid] / n) for rid, kw, _, _ in _rules(t)]


def symbol_strip(t):
    return [
        (sid, text_of(doc), re.sub(r"[$#,]", "", text_of(doc)))
        for sid, (row, doc) in current(load(t, "feed_lines")).items()
        if text_of(doc) is not None
    ]


def status_text_clean(t):
    return [
        (sid, clean(text_of(doc)))
        for sid, (row, doc) in current(load(t, "feed_lines")).items()
        if text_of(doc) is not None
    ]


def retweet_counts(t):
    rts = defaultdict(lambda: (set(), set()))
    for sid, (row, doc) in current(load(t, "feed_lines")).items():
        target = get(doc, "retweeted_status", "id")
        if is_int(target):
            ids, users = rts[target]
            ids.add(sid)
            u = doc["user"].get("id")
            if is_int(u):
                users.add(u)
    return [(k, len(a), len(b)) for k, (a, b) in rts.items()]


def mentions(text):
    return {m.lower() for m in re.findall(r"(?<!\w)@([A-Za-z0-9_]+)", text)}


def mention_edges(t):
    c = Counter()
    for sid, (row, doc) in current(load(t, "feed_lines")).items():
        text = text_of(doc)
        if text is None:
            continue
        for m in mentions(text):
            c[(int_or_none(doc["user"].get("id")), m)] += 1
    return [(u, m, n) for (u, m), n in c.items()]


def hashtag_cooccurrence(t):
    c = Counter()
    for sid, (row, doc) in current(load(t, "feed_lines")).items():
        tags = sorted({h.lower() for h in hashtags(doc)})
        for i, a in enumerate(tags):
            for b in tags[i + 1 :]:
                c[(a, b)] += 1
    return [(a, b, n) for (a, b), n in c.items()]


def word_frequencies(t):
    occ, sts = Counter(), defaultdict(set)
    for sid, (row, doc) in current(load(t, "feed_lines")).items():
        text = text_of(doc)
        if text is None:
            continue
        lang = str_or_none(doc.get("lang"))
        for w in clean(text).split(" "):
            if w:
                occ[(lang, w)] += 1
                sts[(lang, w)].add(sid)
    return [(l, w, n, len(sts[(l, w)])) for (l, w), n in occ.items()]


def url_host_counts(t):
    links, sts = Counter(), defaultdict(set)
    for sid, (row, doc) in current(load(t, "feed_lines")).items():
        text = text_of(doc)
        if text is None:
            continue
        for link in re.findall(r"https?://\S*", text):
            host = re.split(r"[/?#]", link.split("://", 1)[1])[0].split(":")[0].lower()
            links[host] += 1
            sts[host].add(sid)
    return [(h, n, len(sts[h])) for h, n in links.items()]


def exact_duplicate_texts(t):
    groups = defaultdict(list)
    for sid, (row, doc) in current(load(t, "feed_lines")).items():
        text = text_of(doc)
        if text is None:
            continue
        c = clean(text)
        if c:
            groups[c].append((sid, int_or_none(doc["user"].get("id"))))
    return [
        (c, len(v), len({u for _, u in v if u is not None}), min(s for s, _ in v))
        for c, v in groups.items()
        if len(v) >= 2
    ]


def top_accounts(t):
    c = Counter()
    for sid, (row, doc) in current(load(t, "feed_lines")).items():
        u = int_or_none(doc["user"].get("id"))
        if u is not None:
            c[u] += 1
    ranked = sorted(c.items(), key=lambda x: (-x[1], x[0]))[:20]
    return [(i + 1, u, n) for i, (u, n) in enumerate(ranked)]


def top_hashtags_daily(t):
    c = defaultdict(Counter)
    for sid, (row, doc) in current(load(t, "feed_lines")).items():
        ts = created(doc)
        if ts is None:
            continue
        for h in {x.lower() for x in hashtags(doc)}:
            c[ts.date()][h] += 1
    out = []
    for day, counts in c.items():
        ranked = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10]
        out += [(day, i + 1, h, n) for i, (h, n) in enumerate(ranked)]
    return out


def hourly_tracked_volume(t, keywords=("iot",)):
    c = Counter()
    for sid, (row, doc) in current(load(t, "feed_lines")).items():
        text, ts = text_of(doc), created(doc)
        if text is None or ts is None or not matches(text, keywords):
            continue
        c[(hour_of(ts), str_or_none(doc.get("lang")))] += 1
    return [(h, l, n) for (h, l), n in c.items()]


def reply_latency(t):
    cur = current(load(t, "feed_lines"))
    out = []
    for sid, (row, doc) in cur.items():
        parent = doc.get("in_reply_to_status_id")
        if is_int(parent) and parent in cur:
            a, b = created(doc), created(cur[parent][1])
            lat = None if a is None or b is None else math.floor((a - b).total_seconds())
            out.append((sid, parent, lat))
    return out


def reply_thread_roots(t):
    cur = current(load(t, "feed_lines"))
    parent = {}
    for sid, (row, doc) in cur.items():
        p = doc.get("in_reply_to_status_id")
        parent[sid] = p if is_int(p) and p in cur else None
    out = []
    for sid in cur:
        node, depth = sid, 0
        while parent[node] is not None:
            node, depth = parent[node], depth + 1
        out.append((sid, node, depth))
    return out


def reply_thread_sizes(t):
    acc = defaultdict(lambda: [0, 0])
    for sid, root, depth in reply_thread_roots(t):
        acc[root][0] += 1
        acc[root][1] = max(acc[root][1], depth)
    return [(r, n, d) for r, (n, d) in acc.items()]


def status_link_components(t):
    cur = current(load(t, "feed_lines"))
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for sid, (row, doc) in cur.items():
        find(sid)
        for target in (doc.get("in_reply_to_status_id"), get(doc, "retweeted_status", "id")):
            if is_int(target):
                a, b = find(sid), find(target)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    out = []
    for root, nodes in members.items():
        m = min(nodes)
        out += [(n, m, n in cur) for n in nodes]
    return out


def mention_pagerank(t, damping=0.85):
    cur = current(load(t, "feed_lines"))
    weights = Counter()
    nodes = set()
    for sid, (row, doc) in cur.items():
        name = str_or_none(doc["user"].get("screen_name"))
        if name is not None:
            nodes.add(name.lower())
        text = text_of(doc)
        if text is None:
            continue
        for m in mentions(text):
            nodes.add(m)
            if name is not None and name.lower() != m:
                weights[(name.lower(), m)] += 1
    names = sorted(nodes)
    n = len(names)
    out_w = Counter()
    for (a, _), w in weights.items():
        out_w[a] += w
    rank = {v: 1.0 / n for v in names}
    for _ in range(1000):
        dangling = sum(rank[v] for v in names if out_w[v] == 0)
        new = {v: (1 - damping) / n + damping * dangling / n for v in names}
        for (a, b), w in weights.items():
            new[b] += damping * rank[a] * w / out_w[a]
        change = sum(abs(new[v] - rank[v]) for v in names)
        rank = new
        if change < 1e-13:
            break
    return [(v, r) for v, r in rank.items()]


def delete_notice_apply(t):
    lines = load(t, "feed_lines")
    deleted = set()
    for r in lines:
        ok, doc = parse(r["raw"])
        d = get(doc, "delete", "status", "id") if ok else None
        if is_int(d):
            deleted.add(d)
    return [(sid, row["line_id"]) for sid, (row, doc) in current(lines).items() if sid not in deleted]


def _followers(doc):
    return int_or_none(get(doc, "user", "followers_count"))


def status_upsert_merge(t):
    return [
        (sid, row["line_id"], row["landed_at"], _followers(doc))
        for sid, (row, doc) in current(load(t, "feed_lines")).items()
    ]


def account_latest_profile(t):
    best, ids = {}, defaultdict(set)
    for row, doc in status_lines(load(t, "feed_lines"), require_user_id=True):
        u = doc["user"]["id"]
        ids[u].add(doc["id"])
        c = created(doc)
        key = (c is not None, c or datetime.min.replace(tzinfo=UTC), row["landed_at"], row["line_id"])
        if u not in best or key > best[u][0]:
            best[u] = (key, str_or_none(doc["user"].get("screen_name")), _followers(doc))
    return [(u, s, f, len(ids[u])) for u, (_, s, f) in best.items()]


def account_profile_changes(t):
    per = defaultdict(list)
    for row, doc in status_lines(load(t, "feed_lines"), require_user_id=True):
        f, c = _followers(doc), created(doc)
        if f is None or c is None:
            continue
        per[doc["user"]["id"]].append((c, row["landed_at"], row["line_id"], f))
    out = []
    for u, items in per.items():
        # Of lines with one creation time, the last to land counts.
        by_time = {c: f for c, _, _, f in sorted(items)}
        runs = []
        for c, f in by_time.items():
            if not runs or runs[-1][1] != f:
                runs.append((c, f))
        for i, (c, f) in enumerate(runs):
            out.append((u, f, c, runs[i + 1][0] if i + 1 < len(runs) else None))
    return out


def first_arrivals(t):
    best = {}
    for row, doc in status_lines(load(t, "feed_lines")):
        k = (row["landed_at"], row["line_id"])
        if doc["id"] not in best or k < best[doc["id"]][0]:
            best[doc["id"]] = (k, row, doc)
    return {sid: (row, doc) for sid, (_, row, doc) in best.items()}


def stream_status_dedup(t):
    return [(sid, row["line_id"], row["landed_at"]) for sid, (row, doc) in first_arrivals(t).items()]


def stream_hourly_keyword_counts(t, keywords=("iot",)):
    c = Counter()
    for sid, (row, doc) in first_arrivals(t).items():
        text, ts = text_of(doc), created(doc)
        if text is not None and ts is not None and matches(text, keywords):
            c[hour_of(ts)] += 1
    return list(c.items())


def stream_hashtag_sliding_trends(t):
    c = Counter()
    for sid, (row, doc) in first_arrivals(t).items():
        ts = created(doc)
        if ts is None:
            continue
        base = ts.replace(minute=(ts.minute // 15) * 15, second=0, microsecond=0)
        for h in {x.lower() for x in hashtags(doc)}:
            for k in range(4):
                start = base - timedelta(minutes=15 * k)
                c[(start, start + timedelta(hours=1), h)] += 1
    return [(s, e, h, n) for (s, e, h), n in c.items()]


def account_sessions(t, gap_minutes=30):
    per = defaultdict(list)
    for sid, (row, doc) in first_arrivals(t).items():
        u, c = int_or_none(doc["user"].get("id")), created(doc)
        if u is not None and c is not None:
            per[u].append((c, sid))
    out = []
    for u, items in per.items():
        items.sort()
        start, last, n = None, None, 0
        for c, _ in items:
            if start is not None and (c - last).total_seconds() > gap_minutes * 60:
                out.append((u, start, last, n))
                start, n = None, 0
            if start is None:
                start = c
            last, n = c, n + 1
        out.append((u, start, last, n))
    return out


def stream_status_upsert(t):
    return status_upsert_merge(t)


def stream_feed_quarantine(t):
    return [
        (r["line_id"], r["source_file"], r["raw"], line_status(r["raw"]))
        for r in load(t, "feed_lines")
        if line_status(r["raw"]) != "ok"
    ]


def _accepted(t, keywords=("iot",), languages=("en",)):
    for r in load(t, "feed_lines"):
        ok, doc = parse(r["raw"])
        if not ok or not isinstance(doc, dict) or "text" not in doc:
            continue
        lang = doc.get("lang")
        text = doc["text"]
        if isinstance(lang, str) and lang in languages and isinstance(text, str) and matches(text, keywords):
            yield r, payload(text)


def feed_ingest_to_topic(t):
    return [(r["line_id"], p.encode("utf-8")) for r, p in _accepted(t)]


def tracked_feed_to_archive(t):
    return [(r["line_id"], len(p), p.replace('"', "")) for r, p in _accepted(t)]


def rule_feed_to_archives(t):
    out, rules = [], _rules(t)
    for r in load(t, "feed_lines"):
        ok, doc = parse(r["raw"])
        text = text_of(doc) if ok and isinstance(doc, dict) else None
        if text is None:
            continue
        lang = str_or_none(doc.get("lang"))
        p = payload(text)
        for rule_id, _, words, langs in rules:
            passes = langs is None or (lang is not None and lang.lower() in langs)
            if passes and all(matches(text, [w]) for w in words):
                out.append((rule_id, r["line_id"], len(p), p.replace('"', "")))
    return out


def stream_late_row_drop(t, keywords=("iot",), period=timedelta(days=7)):
    """Each period's lines arrive together; the watermark moves between periods."""
    lines = load(t, "feed_lines")
    first = min(r["landed_at"] for r in lines)
    periods = defaultdict(list)
    for row, doc in status_lines(lines):
        text, ts = text_of(doc), created(doc)
        if text is not None and ts is not None and matches(text, keywords):
            periods[(row["landed_at"] - first) // period].append((ts, doc["id"]))
    open_after, hours = None, defaultdict(set)
    for _, arrived in sorted(periods.items()):
        for ts, sid in arrived:
            if open_after is None or hour_of(ts) + timedelta(hours=1) > open_after:
                hours[hour_of(ts)].add(sid)
        newest = max(ts for ts, _ in arrived) - timedelta(hours=1)
        open_after = newest if open_after is None else max(open_after, newest)
    return [(h, len(ids)) for h, ids in hours.items()]


def feed_backfill_to_archive(t):
    return tracked_feed_to_archive(t)


# -- topics ------------------------------------------------------------------------------------


def _decode(v):
    return None if v is None else v.decode("utf-8", errors="replace")


def topic_payload_decode(t):
    out = []
    for r in load(t, "topic_records"):
        v, kind, text = r["value"], None, None
        if v is None:
            kind = "null_value"
        else:
            try:
                s = v.decode("utf-8")
            except UnicodeDecodeError:
                kind = "invalid_utf8"
            else:
                ok, doc = parse(s)
                if not ok:
                    kind = "malformed"
                elif doc is None:
                    kind = "json_null"
                elif not isinstance(doc, str):
                    kind = "not_string"
                else:
                    kind, text = "string", doc
        out.append((r["topic"], r["partition"], r["offset"], kind, text))
    return out


def topic_partition_offsets(t):
    acc = defaultdict(list)
    for r in load(t, "topic_records"):
        acc[(r["topic"], r["partition"])].append(r)
    out = []
    for (topic, p), rs in acc.items():
        offs = [r["offset"] for r in rs]
        ts = [r["timestamp"] for r in rs]
        out.append((topic, p, len(rs), min(offs), max(offs), max(offs) - min(offs) + 1 - len(rs), min(ts), max(ts)))
    return out


def topic_offset_gaps(t):
    acc = defaultdict(set)
    for r in load(t, "topic_records"):
        acc[(r["topic"], r["partition"])].add(r["offset"])
    out = []
    for (topic, p), offs in acc.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b - a > 1:
                out.append((topic, p, a + 1, b - 1, b - a - 1))
    return out


def topic_duplicate_payloads(t):
    acc = defaultdict(list)
    for r in load(t, "topic_records"):
        if r["value"] is not None:
            acc[(r["topic"], r["value"])].append(r)
    return [
        (topic, v, len(rs), min(r["timestamp"] for r in rs), len({r["partition"] for r in rs}))
        for (topic, v), rs in acc.items()
        if len(rs) >= 2
    ]


def topic_out_of_order_records(t):
    acc = defaultdict(list)
    for r in load(t, "topic_records"):
        acc[(r["topic"], r["partition"])].append(r)
    out = []
    for (topic, p), rs in acc.items():
        rs.sort(key=lambda r: r["offset"])
        latest = None
        for r in rs:
            if latest is not None and r["timestamp"] < latest:
                out.append((topic, p, r["offset"], r["timestamp"], (latest - r["timestamp"]).total_seconds()))
            latest = r["timestamp"] if latest is None else max(latest, r["timestamp"])
    return out


def topic_records_by_key(t):
    acc = defaultdict(lambda: [0, set()])
    for r in load(t, "topic_records"):
        a = acc[(r["topic"], _decode(r["key"]))]
        a[0] += 1
        if r["value"] is not None:
            a[1].add(r["value"])
    return [(topic, k, n, len(vs)) for (topic, k), (n, vs) in acc.items()]


def _topic(t, topic="iot_topic"):
    return [r for r in load(t, "topic_records") if r["topic"] == topic]


def topic_length_by_hour(t):
    acc = defaultdict(list)
    for r in _topic(t):
        if r["value"] is not None:
            acc[hour_of(r["timestamp"])].append(len(_decode(r["value"])))
    return [(h, len(v), sum(v) / len(v), max(v)) for h, v in acc.items()]


def topic_enrich_to_archive(t):
    out = []
    for r in _topic(t):
        p = _decode(r["value"])
        out.append((r["topic"], r["partition"], r["offset"], None if p is None else len(p),
                    None if p is None else p.replace('"', "")))
    return out


def archive_readback_committed(t):
    return [(n, s) for _, _, _, n, s in topic_enrich_to_archive(t)]


def topic_relay_key_value(t):
    return [(r["topic"], r["partition"], r["offset"], _decode(r["key"]), _decode(r["value"])) for r in _topic(t)]


def topic_offset_range_read(t):
    return [tuple(r.values()) for r in _topic(t) if r["partition"] in range(6)]


# -- landed JSON, roster, labels -----------------------------------------------------------------


def _object_lines(t):
    for r in load(t, "json_drops"):
        ok, doc = parse(r["line"])
        if ok and isinstance(doc, dict):
            yield r, doc


def json_drop_corrupt_lines(t):
    out = []
    for r in load(t, "json_drops"):
        if r["line"] is None or r["line"].strip() == "":
            continue
        ok, doc = parse(r["line"])
        if not ok:
            out.append((r["drop_id"], r["rel_path"], r["line"], "malformed"))
        elif not isinstance(doc, dict):
            out.append((r["drop_id"], r["rel_path"], r["line"], "not_object"))
    return out


def _ts(v):
    if isinstance(v, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", v):
        try:
            return datetime.strptime(v, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=UTC)
        except ValueError:
            return None
    return None


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def json_drop_flatten(t):
    out = []
    for r, doc in _object_lines(t):
        hum = get(doc, "reading", "hum")
        ok = doc.get("ok")
        out.append((r["drop_id"], str_or_none(doc.get("device_id")), _ts(doc.get("ts")),
                    _num(get(doc, "reading", "temp")), len(hum) if isinstance(hum, list) else None,
                    ok if isinstance(ok, bool) else None))
    return out


def device_daily_readings(t):
    acc = defaultdict(list)
    for _, dev, ts, temp, _, _ in json_drop_flatten(t):
        if dev is not None and ts is not None and temp is not None:
            acc[(dev, ts.date())].append(temp)
    return [(d, day, len(v), sum(v) / len(v), min(v), max(v)) for (d, day), v in acc.items()]


def roster_title_counts(t):
    c = Counter()
    for r in load(t, "roster_rows"):
        s = r["second"]
        title = None if s is None or s.strip() == "" else s.strip().upper()
        c[title] += 1
    return list(c.items())


def roster_dedupe(t):
    def norm(v):
        return None if v is None or v.strip() == "" else v.strip().upper()

    c = Counter((norm(r["first"]), norm(r["second"])) for r in load(t, "roster_rows"))
    return [(a, b, n) for (a, b), n in c.items()]


def roster_table_load(t):
    return [(r["first"], r["second"]) for r in load(t, "roster_rows")]


def roster_overwrite_from_json(t):
    return roster_table_load(t)


def label_agreement(t):
    acc = defaultdict(list)
    for r in load(t, "relevance_labels"):
        if r["relevant"] is not None:
            acc[r["status_id"]].append(r)
    out = []
    for sid, rs in acc.items():
        pos = sum(1 for r in rs if r["relevant"])
        n = len(rs)
        maj = True if pos * 2 > n else (False if pos * 2 < n else None)
        out.append((sid, n, pos, len({r["annotator"] for r in rs if r["annotator"] is not None}), maj, pos in (0, n)))
    return out


def status_daily_changes(d):
    """The whole status table at the end of every day, compared with the day before."""
    lines = sorted(load(d, "feed_lines"), key=lambda r: (r["landed_at"], r["line_id"]))
    posted = {row["line_id"]: doc["id"] for row, doc in status_lines(lines)}
    table, gone, changes = {}, set(), []
    for day in sorted({row["landed_at"].date() for row in lines}):
        before = dict(table)
        for row in (r for r in lines if r["landed_at"].date() == day):
            notice = get(parse(row["raw"])[1], "delete", "status", "id")
            if row["line_id"] in posted:
                table[posted[row["line_id"]]] = row
            if is_int(notice):
                gone.add(notice)
        for key in gone & set(table):
            del table[key]
        for key in set(before) | set(table):
            old, new = before.get(key), table.get(key)
            if old is None or new is None or old["raw"] != new["raw"]:
                change = "insert" if old is None else "delete" if new is None else "update"
                changes.append((day, key, change, (new or old)["line_id"]))
    return changes


def topic_compacted_snapshot(t):
    newest = {}
    for r in load(t, "topic_records"):
        key = (r["topic"], r["partition"], r["key"])
        if r["key"] is not None and (key not in newest or r["offset"] > newest[key]["offset"]):
            newest[key] = r
    return [(*k, r["offset"], r["timestamp"], r["value"]) for k, r in newest.items() if r["value"] is not None]


def topic_mirror_offsets(t):
    out, ends = [], defaultdict(int)
    for r in sorted(load(t, "topic_records"), key=lambda r: r["offset"]):
        place = (r["topic"], r["partition"])
        out.append((*place, ends[place], r["offset"], r["key"], r["value"], r["timestamp"]))
        ends[place] += 1
    return out


def tracked_volume_spikes(t, keywords=("iot",), languages=("en",), factor=3):
    counts = defaultdict(int)
    for row, doc in current(load(t, "feed_lines")).values():
        text, made = text_of(doc), created(doc)
        if text is not None and made and doc.get("lang") in languages and matches(text, keywords):
            counts[hour_of(made)] += 1
    out, hour, past = [], min(counts, default=None), []
    while hour is not None and hour <= max(counts):
        mean = sum(past[-24:]) / 24 if len(past) >= 24 else None
        n = counts.get(hour, 0)
        out.append((hour, n, mean, None if mean is None else n > factor * mean))
        past.append(n)
        hour += timedelta(hours=1)
    return out


def track_keyword_suggestions(t, keywords=("iot",), languages=("en",)):
    every, tracked, n_all, n_tracked = Counter(), Counter(), 0, 0
    for row, doc in current(load(t, "feed_lines")).values():
        text = text_of(doc)
        if text is None or doc.get("lang") not in languages:
            continue
        words = {w.lower() for w in re.findall(r"\w+", re.sub(r"https?://\S*", " ", text))}
        n_all += 1
        every.update(words)
        if words & set(keywords):
            n_tracked += 1
            tracked.update(words)
    return [
        (w, k, every[w], (k / n_tracked) / (every[w] / n_all))
        for w, k in tracked.items() if w not in keywords
    ]


def json_drop_table_load(t):
    out = []
    for r in load(t, "json_drops"):
        ok, doc = parse(r["line"])
        found = [doc] if isinstance(doc, dict) else doc
        if not ok or not isinstance(found, list) or not all(isinstance(d, dict) for d in found):
            continue
        for d in found:
            ts, flag = d.get("ts"), d.get("ok")
            out.append((str_or_none(d.get("device_id")), str_or_none(ts), _num(get(d, "reading", "temp")),
                        flag if isinstance(flag, bool) else None))
    return out


def live_rule_changes(t):
    landed = {r["line_id"]: r["landed_at"] for r in load(t, "feed_lines")}
    out = []
    for rule_id, line_id, _, _ in rule_feed_to_archives(t):
        added = datetime(2026, 11, 1, tzinfo=UTC) + timedelta(days=rule_id % 20)
        at = landed[line_id] if landed[line_id].tzinfo else landed[line_id].replace(tzinfo=UTC)
        if added <= at < added + timedelta(days=10):
            out.append((rule_id, line_id))
    return out


def feed_delivery_audit(t):
    accepted, delivered = Counter(), Counter()
    for r, p in _accepted(t):
        accepted[p] += 1
        delivered[p] += {0: 0, 1: 2}.get(r["line_id"] % 50, 1)
    return [(p, n, delivered[p]) for p, n in accepted.items() if n != delivered[p]]
