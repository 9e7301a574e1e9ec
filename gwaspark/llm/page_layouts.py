"""Invented web pages of many layouts, on which the main-text model is trained.

Main text is marked by a private-use character, so a parsed page carries its own labels.
"""

from __future__ import annotations

import numpy as np

MARK = ""
MAIN = "content article post entry main story text body page single".split()
ASIDE = {
    "nav": "nav menu navigation breadcrumb topbar links".split(),
    "header": "header masthead banner top logo".split(),
    "footer": "footer bottom copyright legal colophon".split(),
    "aside": "sidebar aside widget related recommended popular tags".split(),
    "section": "comments comment discussion replies responses thread".split(),
    "div": "ad ads advert advertisement sponsor promo cookie consent notice alert popup modal share social newsletter subscribe".split(),
    "form": "search login signup form contact".split(),
}


def invented_page(random: np.random.Generator) -> str:
    pick = lambda options: options[random.integers(len(options))]
    word = lambda: "".join(pick(("an", "the", "or", "ti", "re", "es", "un", "ka", "lo", "é")) for _ in range(random.integers(1, 4)))
    sentence = lambda most: " ".join(word() for _ in range(random.integers(1, most))).capitalize() + pick((".", ".", ",", "", "?"))
    text = lambda most: " ".join(sentence(18) for _ in range(random.integers(1, most)))

    def attributes(names: list[str]) -> str:
        name = pick(names) + pick(("", "", "-box", "-1", "_wrap", " clear", "-list"))
        return pick((f' class="{name}"', f' class="{name}"', f' id="{name}"', ""))

    def aside(kind: str) -> str:
        if kind == "nav":
            inner = "<ul>" + "".join(f'<li><a href="/{word()}">{word()}</a></li>' for _ in range(random.integers(2, 9))) + "</ul>"
        elif kind == "form":
            inner = f"<label>{sentence(4)}</label><input><button>{word()}</button><p>{sentence(9)}</p>"
        elif kind == "section":
            inner = "".join(f"<div{attributes(['comment', 'reply'])}><b>{word()}</b><p>{text(3)}</p></div>" for _ in range(random.integers(1, 6)))
        else:
            inner = pick((text(3), f"<p>{text(3)}</p>", f"<h3>{word()}</h3><ul><li><a>{sentence(6)}</a></li><li><a>{sentence(6)}</a></li></ul>"))
        names = attributes(ASIDE[kind])
        # Without a telling tag, the name has to tell.
        tag = kind if not names or random.random() < 0.6 else "div"
        return f"<{tag}{names or attributes(ASIDE[kind][:1]) or f' class={ASIDE[kind][0]}'}>{inner}</{tag}>"

    def block() -> str:
        most = pick((1, 2, 4, 7)) + 1
        body = MARK + text(most)
        return pick((
            f"<p>{body}</p>", f"<p>{body}</p>", f"<p>{body}</p>", f"<p><b>{body}<br>", f"<h2>{MARK}{sentence(8)}</h2>",
            f"<ul><li>{body}</li><li>{body}</li></ul>", f"<blockquote><p>{body}</p></blockquote>",
            f"<p>{body} <a href=x>{word()}</a> {word()}</p>", f"<pre>{body}</pre>", f"<table><tr><td>{body}</td></tr></table>",
        ))

    blocks = [f"<h1>{MARK}{sentence(12)}</h1>"] + [block() for _ in range(random.integers(1, 12))]
    if random.random() < 0.3:
        blocks[0] = f"<header>{blocks[0]}</header>"
    for kind in ("section", "div", "aside", "form", "footer"):
        if random.random() < 0.12:
            blocks.insert(int(random.integers(1, len(blocks) + 1)) if kind != "section" else len(blocks), aside(kind))
    main = f"<article{pick(('', attributes(MAIN)))}>{''.join(blocks)}</article>"
    if random.random() < 0.35:
        main = f"<div class='{pick(MAIN)}{pick(('', '-body', ' wide'))}'>{''.join(blocks)}</div>"
    if random.random() < 0.35:
        main = f"<{pick(('main', 'div'))}>{main}</{pick(('main', 'div'))}>"
    before = [aside(k) for k in ("header", "nav", "div", "form") if random.random() < 0.6]
    after = [aside(k) for k in ("aside", "section", "div", "form", "footer") if random.random() < 0.5]
    return f"<html><head><title>{word()}</title><style>p{{}}</style></head><body>{''.join([*before, main, *after])}</body></html>"
