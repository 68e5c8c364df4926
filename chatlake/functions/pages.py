"""Field rules for each kind of captured chat page.

Each function takes one page body and returns plain Python values; the
Spark jobs in ``chatlake.operators.extract`` call them once per page inside
Arrow-batched tasks and explode the nested results on the JVM side.
"""

from __future__ import annotations

from chatlake.functions.html import Node, parse, path_piece, to_count, to_int, user_link

UNKNOWN_AUTHOR = (0, "unknown")


def _unique(nodes):
    seen = set()
    out = []
    for n in nodes:
        if id(n) not in seen:
            seen.add(id(n))
            out.append(n)
    return out


def _links_under(scope: Node, outer_cls: str, inner_cls: str | None = None) -> list:
    """``a`` elements matching '.outer_cls [.inner_cls] a' below ``scope``, in page order."""
    found = []
    for outer in scope.find_all(cls=outer_cls):
        holders = outer.find_all(cls=inner_cls) if inner_cls else [outer]
        for holder in holders:
            found.extend(holder.find_all(tag="a"))
    return sorted(_unique(found), key=lambda n: n.idx)


def _closest(node: Node, cls: str):
    p = node.parent
    while p is not None:
        if cls in p.classes:
            return p
        p = p.parent
    return None


def star_state(stars_el) -> tuple:
    """(stars, starred_by_you, pinned) from a message's .stars element (or None)."""
    if stars_el is None:
        return (0, False, False)
    times = stars_el.find(cls="times")
    text = times.text().strip() if times is not None else ""
    stars = 1 if text == "" else to_count(text)
    return (stars, stars_el.has_class("user-star"), stars_el.has_class("owner-star"))


def parse_transcript(body: str, landing: bool = False) -> dict:
    """Everything the transcript jobs read from one transcript page.

    ``error`` is set when the page cannot be loaded: a message with two or
    more reply links or star blocks, or a message id that is not an integer.
    """
    root = parse(body)
    error = None
    authors: dict = {}

    def author_of(mono):
        if mono is None:
            return UNKNOWN_AUTHOR, False
        key = id(mono)
        if key not in authors:
            links = _links_under(mono, "signature", "username")
            if len(links) == 1:
                uid, name = user_link(links[0])
                authors[key] = ((uid, name), True) if uid is not None else (UNKNOWN_AUTHOR, False)
            else:
                authors[key] = (UNKNOWN_AUTHOR, False)
        return authors[key]

    transcript = root.find(id_="transcript")
    messages = []
    for pos, m in enumerate(root.find_all(cls="message")):
        raw_id = m.get("id")
        pieces = raw_id.split("-") if raw_id is not None else []
        msg_id = to_int(pieces[1]) if len(pieces) > 1 else None
        if msg_id is None and error is None:
            error = f"message {pos}: id attribute {raw_id!r} has no integer second '-' piece"
        replies = m.find_all(cls="reply-info")
        if len(replies) > 1 and error is None:
            error = f"message {raw_id}: {len(replies)} reply links"
        stars_els = m.find_all(cls="stars")
        if len(stars_els) > 1 and error is None:
            error = f"message {raw_id}: {len(stars_els)} star blocks"
        parent = None
        if replies:
            href = replies[0].get("href")
            if href is not None and "#" in href:
                parent = to_int(href.split("#", 1)[1])
        edited = m.find(cls="edits") is not None
        stars, by_you, pinned = star_state(stars_els[0] if stars_els else None)
        content_el = m.find(cls="content")
        (owner_id, owner_name), _ = author_of(_closest(m, "monologue"))
        messages.append(
            {
                "pos": pos,
                "id": msg_id,
                "content": content_el.inner_html(body).strip() if content_el is not None else None,
                "owner_user_id": owner_id,
                "owner_user_name": owner_name,
                "parent_message_id": parent,
                "edited": edited,
                "edits": None if edited else 0,
                "stars": stars,
                "starred": (stars or 0) > 0,
                "starred_by_you": by_you,
                "pinned": pinned,
                "pins": None if pinned else 0,
                "in_transcript": transcript is not None and m.has_ancestor(transcript),
            }
        )

    monologues = []
    for pos, mono in enumerate(root.find_all(cls="monologue")):
        links = _links_under(mono, "username")
        uid, name = user_link(links[0]) if links else (None, None)
        first = mono.find(cls="content")
        monologues.append(
            {
                "pos": pos,
                "owner_user_id": uid,
                "owner_user_name": name,
                "first_content": first.inner_html(body).strip() if first is not None else None,
            }
        )

    room_ok = True
    if transcript is not None:
        for mono in transcript.find_all(cls="monologue"):
            if not author_of(mono)[1]:
                room_ok = False
                break
    room_links = _links_under(root, "room-name")
    room_id, room_name = (None, None)
    if room_links:
        last = room_links[-1]
        room_id, room_name = to_int(path_piece(last.get("href"), 2)), last.text()

    links = []
    main = root.find(tag="div", id_="main")
    if main is not None:
        if landing:
            first_a = main.find(tag="a")
            if first_a is not None and first_a.get("href") is not None:
                links.append({"kind": "first", "href": first_a.get("href")})
        for link in main.find_all(tag="link"):
            if "next" in (link.get("rel") or "").split():
                if link.get("href") is not None:
                    links.append({"kind": "next", "href": link.get("href")})
                break
    pager = root.find(tag="div", cls="pager")
    if pager is not None:
        for a in pager.find_all(tag="a"):
            if a.get("href") is not None:
                links.append({"kind": "pager", "href": a.get("href")})

    return {
        "error": error,
        "room_id": room_id,
        "room_name": room_name,
        "room_ok": room_ok,
        "messages": messages,
        "monologues": monologues,
        "links": links,
    }


def parse_history(body: str) -> dict | None:
    """Current version, revisions and pin paragraphs of a message history page."""
    root = parse(body)
    monos = root.find_all(cls="monologue")
    if not monos:
        return None
    current = monos[0]
    anchor = None
    for message in current.find_all(cls="message"):
        anchor = message.find(tag="a")
        if anchor is not None:
            break
    msg_id = to_int(anchor.get("name")) if anchor is not None else None
    room_id = None
    if anchor is not None and anchor.get("href") is not None:
        room_id = to_int(anchor.get("href").split("?", 1)[0].split("/")[-1])
    owner_links = _links_under(current, "username")
    owner_id, owner_name = user_link(owner_links[0]) if owner_links else (None, None)
    stars_el = current.find(cls="stars")
    stars, _, pin_marker = star_state(stars_el)
    content_el = current.find(cls="content")
    revisions = []
    for mono in monos[1:]:
        label_el = mono.find(tag="b")
        links = _links_under(mono, "username")
        uid, uname = user_link(links[0]) if links else (None, None)
        revisions.append(
            {"label": label_el.text() if label_el is not None else None, "user_id": uid, "user_name": uname}
        )
    source = None
    if len(monos) > 1:
        rev_content = monos[1].find(cls="content")
        if rev_content is not None:
            source = _text_after_first_b(rev_content).strip()
    paragraphs = []
    scope = root.find(id_="content")
    for p in scope.find_all(tag="p") if scope is not None else []:
        is_pin = any("owner-star" in s.classes for s in p.find_all(cls="stars"))
        link = p.find(tag="a")
        uid, uname = user_link(link) if link is not None else (None, None)
        paragraphs.append({"is_pin": is_pin, "user_id": uid, "user_name": uname})
    return {
        "id": msg_id,
        "room_id": room_id,
        "content": content_el.inner_html(body).strip() if content_el is not None else None,
        "content_source": source,
        "owner_user_id": owner_id,
        "owner_user_name": owner_name,
        "stars": stars,
        "starred": (stars or 0) > 0,
        "pin_marker": pin_marker,
        "revisions": revisions,
        "paragraphs": paragraphs,
    }


def _text_after_first_b(node: Node) -> str:
    """Text of ``node`` that follows its first ``b`` element (all text if none)."""
    parts: list[str] = []
    first_b = node.find(tag="b")
    after = first_b is None
    stack = list(reversed(node.children))
    while stack:
        item = stack.pop()
        if item is first_b:
            after = True
        elif not isinstance(item, str):
            stack.extend(reversed(item.children))
        elif after:
            parts.append(item)
    return "".join(parts)


def _count_in(root: Node, cls: str):
    el = root.find(cls=cls)
    return to_int(el.text().replace(",", "")) if el is not None else None


def parse_profile(body: str) -> dict | None:
    """A user row from a profile page; None when the page has no h1."""
    root = parse(body)
    h1 = root.find(tag="h1")
    if h1 is None:
        return None
    status = root.find(cls="user-status")
    rep = root.find(cls="reputation-score")
    return {
        "name": h1.text(),
        "is_moderator": status is not None and "♦" in status.text(),
        "message_count": _count_in(root, "user-message-count-xxl"),
        "room_count": _count_in(root, "user-room-count-xxl"),
        "reputation": -1 if rep is None else to_int((rep.get("title") or "").replace(",", "")),
    }


def parse_room_info(body: str, require_heading: bool = True) -> dict | None:
    """A room row from a room info page; None when the page has no h1 and one is required."""
    root = parse(body)
    h1 = root.find(tag="h1")
    if h1 is None and require_heading:
        return None
    card = root.find(cls="roomcard-xxl")
    description = parent_site = None
    tags: list = []
    if card is not None:
        p = card.find(tag="p")
        description = p.inner_html(body).strip() if p is not None else None
        img = card.find(tag="img")
        parent_site = img.get("title") if img is not None else None
        tags = [t.text() for t in card.find_all(cls="tag")]
    owner_ids: list = []
    owner_names: list = []
    cards = root.find(id_="room-ownercards")
    if cards is not None:
        for usercard in cards.find_all(cls="usercard"):
            a = usercard.find(tag="a")
            if a is not None:
                uid, name = user_link(a)
                owner_ids.append(uid)
                owner_names.append(name)
    return {
        "name": h1.text() if h1 is not None else None,
        "description": description,
        "message_count": _count_in(root, "room-message-count-xxl"),
        "user_count": _count_in(root, "room-user-count-xxl"),
        "parent_site_name": parent_site,
        "owner_user_ids": owner_ids,
        "owner_user_names": owner_names,
        "tags": tags,
    }
