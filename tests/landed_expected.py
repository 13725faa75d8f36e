"""Plain-Python statements of the landed-response queries, used as a
brute-force check on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re

MAIN = {"languages": ["matchedUser"], "solved": ["acSubmissionNum"], "profile": ["data", "matchedUser"],
        "calendar": ["data", "matchedUser"], "skills": ["data", "matchedUser"],
        "contest": ["data", "userContestRankingHistory"],
        "progress": ["data", "userProfileUserQuestionProgressV2"],
        "daily": ["data", "activeDailyCodingChallengeQuestion"], "solution": ["data", "question", "solution"]}


def parse(body):
    if body is None:
        return "failed", None
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed", None
    errs = doc.get("errors") if isinstance(doc, dict) else None
    if isinstance(errs, list) and errs:
        return "error", doc
    return "ok", doc


def dig(doc, *path):
    for p in path:
        if not isinstance(doc, dict):
            return None
        doc = doc.get(p)
    return doc


def landing(rows):
    out = []
    for rid, fam, key, _, body in rows:
        st, doc = parse(body)
        msg = None
        if st == "error":
            first = doc["errors"][0]
            msg = first.get("message") if isinstance(first, dict) else None
            if msg is not None and not isinstance(msg, str):
                msg = json.dumps(msg)
        has = st == "ok" and fam in MAIN and dig(doc, *MAIN[fam]) is not None
        out.append((rid, fam, key, st, msg, has))
    return out


def _first(arr, label, field="count"):
    for it in arr or []:
        if isinstance(it, dict) and it.get("difficulty") == label:
            return it.get(field)
    return None


def solved(rows):
    out = []
    for rid, fam, key, _, body in rows:
        if fam != "solved":
            continue
        st, doc = parse(body)
        vals = []
        for arr in ("totalSubmissionNum", "acSubmissionNum"):
            for lv in ("Easy", "Medium", "Hard"):
                v = _first(dig(doc, arr), lv) if st == "ok" else None
                vals.append(v if v is not None else 0)
        out.append((rid, key, *vals))
    return out


def languages(rows):
    out = []
    for rid, fam, key, _, body in rows:
        if fam != "languages":
            continue
        st, doc = parse(body)
        if st != "ok":
            continue
        items = dig(doc, "matchedUser", "languageProblemCount")
        for i, it in enumerate(items or []):
            it = it or {}
            name = it.get("languageName")
            n = it.get("problemsSolved")
            out.append((rid, i, key, name if name is not None else "Unknown", n if n is not None else 0))
    return out


def calendar(rows):
    out = {}
    for rid, fam, key, _, body in rows:
        if fam not in ("profile", "calendar"):
            continue
        st, doc = parse(body)
        if st != "ok":
            continue
        text = (dig(doc, "data", "matchedUser", "submissionCalendar") if fam == "profile"
                else dig(doc, "data", "matchedUser", "userCalendar", "submissionCalendar"))
        if not isinstance(text, str):
            continue
        try:
            cal = json.loads(text)
        except ValueError:
            continue
        if not isinstance(cal, dict):
            continue
        for k, n in cal.items():
            if not re.fullmatch(r"[+-]?[0-9]+", k) or n is None or not isinstance(n, int):
                continue
            day = dt.date(1970, 1, 1) + dt.timedelta(days=int(k) // 86400)
            out[(rid, fam, key, day)] = out.get((rid, fam, key, day), 0) + n
    return [(*k, v) for k, v in out.items()]


def contest_history(rows):
    out = []
    for rid, fam, key, _, body in rows:
        if fam != "contest":
            continue
        st, doc = parse(body)
        if st != "ok":
            continue
        for i, e in enumerate(dig(doc, "data", "userContestRankingHistory") or []):
            e = e or {}
            c = e.get("contest") or {}
            out.append((rid, i, key, e.get("attended"), e.get("rating"), e.get("ranking"), e.get("trendDirection"),
                        e.get("problemsSolved"), e.get("totalProblems"), e.get("finishTimeInSeconds"),
                        c.get("title"), c.get("startTime")))
    return out


def skills(rows):
    out = []
    for rid, fam, key, _, body in rows:
        if fam != "skills":
            continue
        st, doc = parse(body)
        t = dig(doc, "data", "matchedUser", "tagProblemCounts") if st == "ok" else None
        if t is None:
            continue
        for tier in ("advanced", "intermediate", "fundamental"):
            for i, it in enumerate(t.get(tier) or []):
                it = it or {}
                out.append((rid, tier, i, key, it.get("tagName"), it.get("tagSlug"), it.get("problemsSolved")))
    return out


def progress(rows):
    out = []
    names = ("numAcceptedQuestions", "numFailedQuestions", "numUntouchedQuestions", "userSessionBeatsPercentage")
    for rid, fam, key, _, body in rows:
        if fam != "progress":
            continue
        st, doc = parse(body)
        p = dig(doc, "data", "userProfileUserQuestionProgressV2") if st == "ok" else None
        if p is None:
            continue
        labels = []
        for n in names:
            for it in p.get(n) or []:
                lab = (it or {}).get("difficulty")
                if lab is not None and lab not in labels:
                    labels.append(lab)
        for lab in labels:
            out.append((rid, lab, key, _first(p.get(names[0]), lab), _first(p.get(names[1]), lab),
                        _first(p.get(names[2]), lab), _first(p.get(names[3]), lab, "percentage")))
    return out


def health(rows):
    fams = {}
    for rid, fam, key, _, body in rows:
        st, doc = parse(body)
        f = fams.setdefault(fam, {"n": 0, "keys": {}, "ok": 0, "error": 0, "failed": 0, "malformed": 0, "msgs": {}})
        f["n"] += 1
        f[st] += 1
        f["keys"][key] = f["keys"].get(key, 0) + 1
        if st == "error":
            first = doc["errors"][0]
            msg = first.get("message") if isinstance(first, dict) else None
            if msg is not None:
                f["msgs"][msg] = f["msgs"].get(msg, 0) + 1
    out = []
    for fam, f in fams.items():
        top = min(f["msgs"].items(), key=lambda kv: (-kv[1], kv[0].encode()))[0] if f["msgs"] else None
        out.append((fam, f["n"], len(f["keys"]), f["ok"], f["error"], f["failed"], f["malformed"],
                    sum(1 for v in f["keys"].values() if v > 1), top))
    return out


def _calendar_of(text):
    if not isinstance(text, str):
        return None
    try:
        cal = json.loads(text)
    except ValueError:
        return None
    return cal if isinstance(cal, dict) else None


def _days(cal):
    out = {}
    for k, n in cal.items():
        if re.fullmatch(r"[+-]?[0-9]+", k) and isinstance(n, int) and not isinstance(n, bool):
            day = dt.date(1970, 1, 1) + dt.timedelta(days=int(k) // 86400)
            out[day] = out.get(day, 0) + n
    return out


def unique_submissions(subs):
    """subs: (submission_id, username, title_slug, status_display, submitted_epoch, landed_at)."""
    first = {}
    for r in subs:
        if r[0] not in first or r[5] < first[r[0]][5]:
            first[r[0]] = r
    return list(first.values())


def _day_of(epoch):
    if epoch is None or not re.fullmatch(r"[+-]?[0-9]+", epoch):
        return None
    return dt.date(1970, 1, 1) + dt.timedelta(days=int(epoch) // 86400)


def calendar_consistency(rows, subs):
    latest = {}
    for rid, fam, key, fetched, body in rows:
        if fam != "profile":
            continue
        st, doc = parse(body)
        cal = _calendar_of(dig(doc, "data", "matchedUser", "submissionCalendar")) if st == "ok" else None
        if cal is None:
            continue
        if key not in latest or (fetched, rid) > latest[key][0]:
            latest[key] = ((fetched, rid), cal)
    daily = {}
    for r in unique_submissions(subs):
        d = _day_of(r[4])
        if d is not None:
            daily[(r[1], d)] = daily.get((r[1], d), 0) + 1
    out = []
    for key, (_, cal) in latest.items():
        days = _days(cal)
        if not days:
            continue
        lo, hi = min(days), max(days)
        comp = {d: n for (u, d), n in daily.items() if u == key and lo <= d <= hi}
        for d in set(days) | set(comp):
            a, b = days.get(d, 0), comp.get(d, 0)
            out.append((key, d, a, b, a == b))
    return out


def daily_solvers(rows, subs):
    latest = {}
    for rid, fam, key, fetched, body in rows:
        if fam != "daily":
            continue
        st, doc = parse(body)
        d = dig(doc, "data", "activeDailyCodingChallengeQuestion") if st == "ok" else None
        if d is None:
            continue
        try:
            date = dt.date.fromisoformat(d.get("date"))
        except (TypeError, ValueError):
            continue
        if date not in latest or (fetched, rid) > latest[date][0]:
            latest[date] = ((fetched, rid), dig(d, "question", "titleSlug"))
    acc = [r for r in unique_submissions(subs) if r[3] == "Accepted"]
    out = []
    for date, (_, slug) in latest.items():
        hits = [r for r in acc if r[2] == slug and _day_of(r[4]) == date]
        out.append((date, slug, len({r[1] for r in hits}), len(hits)))
    return out


def year_calendars(rows):
    out = []
    for rid, fam, key, _, body in rows:
        if fam != "calendar":
            continue
        st, doc = parse(body)
        c = dig(doc, "data", "matchedUser", "userCalendar") if st == "ok" else None
        if c is None:
            continue
        badges = c.get("dccBadges")
        cal = _calendar_of(c.get("submissionCalendar"))
        out.append((rid, key, c.get("activeYears"), c.get("streak"), c.get("totalActiveDays"),
                    len(badges) if isinstance(badges, list) else None, len(cal) if cal is not None else None))
    return out


def _usable(rows, family, *path):
    """(response id, request key, payload, value at path) of usable responses whose value there is not null."""
    for rid, fam, key, _, body in rows:
        if fam == family:
            st, doc = parse(body)
            if st == "ok" and dig(doc, *path) is not None:
                yield rid, key, doc, dig(doc, *path)


def _pick(item, *fields):
    return None if item is None else {f: item.get(f) for f in fields}


def _all(items, *fields):
    return None if items is None else [_pick(x, *fields) for x in items]


def _count_at(items, i):
    return (items[i] or {}).get("count") if items is not None and i < len(items) else None


BADGE = ("id", "displayName", "icon", "creationDate")
LEVEL_COUNT = ("difficulty", "count", "submissions")
LISTED = ("title", "titleSlug", "timestamp", "statusDisplay", "lang")


def profiles(rows):
    out = []
    for rid, _, _, m in _usable(rows, "profile", "data", "matchedUser"):
        p = m.get("profile") or {}
        out.append((rid, m.get("username"), p.get("realName"), p.get("birthday"), p.get("userAvatar"), p.get("ranking"),
                    p.get("reputation"), m.get("githubUrl"), m.get("twitterUrl"), m.get("linkedinUrl"), p.get("websites"),
                    p.get("countryName"), p.get("company"), p.get("school"), p.get("skillTags"), p.get("aboutMe")))
    return out


def badges(rows):
    return [(rid, key, None if m.get("badges") is None else len(m["badges"]), _all(m.get("badges"), *BADGE),
             _all(m.get("upcomingBadges"), "name", "icon"), _pick(m.get("activeBadge"), *BADGE))
            for rid, key, _, m in _usable(rows, "profile", "data", "matchedUser")]


def solved_summaries(rows):
    out = []
    for rid, key, _, m in _usable(rows, "profile", "data", "matchedUser"):
        accepted = dig(m, "submitStats", "acSubmissionNum")
        out.append((rid, key, *(_count_at(accepted, i) for i in range(4)),
                    _all(dig(m, "submitStats", "totalSubmissionNum"), *LEVEL_COUNT), _all(accepted, *LEVEL_COUNT)))
    return out


def submission_lists(rows):
    return [(rid, i, key, *((x or {}).get(f) for f in LISTED))
            for rid, key, _, items in _usable(rows, "profile", "data", "recentSubmissionList") for i, x in enumerate(items)]


def full_profiles(rows):
    out = []
    for rid, key, doc, m in _usable(rows, "profile", "data", "matchedUser"):
        accepted, catalog = dig(m, "submitStats", "acSubmissionNum"), dig(doc, "data", "allQuestionsCount")
        total = _all(dig(m, "submitStats", "totalSubmissionNum"), *LEVEL_COUNT)
        stats = None if m.get("submitStats") is None else {"totalSubmissionNum": total, "acSubmissionNum": _all(accepted, *LEVEL_COUNT)}
        out.append((rid, key, *(_count_at(items, i) for i in range(4) for items in (accepted, catalog)),
                    dig(m, "profile", "ranking"), dig(m, "contributions", "points"), dig(m, "profile", "reputation"),
                    _calendar_of(m.get("submissionCalendar")), _all(dig(doc, "data", "recentSubmissionList"), *LISTED), total, stats))
    return out


def contest_summaries(rows):
    out = []
    for rid, key, _, data in _usable(rows, "contest", "data"):
        k, history = data.get("userContestRanking") or {}, data.get("userContestRankingHistory")
        attended = None if history is None else [
            {**_pick(e, "attended", "rating", "ranking", "trendDirection", "problemsSolved", "totalProblems", "finishTimeInSeconds"),
             "contest": _pick(e.get("contest"), "title", "startTime")} for e in history if e and e.get("attended") is True]
        out.append((rid, key, *(k.get(f) for f in ("attendedContestsCount", "rating", "globalRanking", "totalParticipants", "topPercentage")),
                    dig(k, "badge", "name"), None if attended is None else len(attended), attended))
    return out


def daily_problems(rows):
    out = []
    for rid, _, _, d in _usable(rows, "daily", "data", "activeDailyCodingChallengeQuestion"):
        q = d.get("question") or {}
        out.append((rid, dt.date.fromisoformat(d["date"]) if d.get("date") else None,
                    None if d.get("link") is None else "https://site.example" + d["link"],
                    *(q.get(f) for f in ("questionId", "questionFrontendId", "title", "titleSlug", "difficulty", "isPaidOnly",
                                         "content", "exampleTestcases")),
                    _all(q.get("topicTags"), "name", "slug", "translatedName"), q.get("hints"),
                    _pick(q.get("solution"), "id", "canSeeDetail", "paidOnly", "hasVideoSolution", "paidOnlyVideo"),
                    *(q.get(f) for f in ("companyTagStats", "likes", "dislikes", "similarQuestions"))))
    return out


def solutions(rows):
    return [(rid, key, *(s.get(f) for f in ("id", "title", "content", "paidOnly")), dig(s, "rating", "count"),
             dig(s, "rating", "average"), *(dig(s, "topic", f) for f in ("id", "commentCount", "viewCount")))
            for rid, key, _, s in _usable(rows, "solution", "data", "question", "solution")]
