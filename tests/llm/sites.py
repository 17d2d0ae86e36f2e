"""Synthetic web pages with varied layouts and non-semantic CSS class names."""

from __future__ import annotations

import random

from tests.llm.corpus import generate_text

LAYOUT_TEMPLATES = (
    "<div class=a><div class=b>{story}</div>{comments}{sidebar}</div>",
    "<div class=a><div class=b>{story}{comments}</div>{sidebar}</div>",
    "<article>{story}</article>{comments}{sidebar}",
    "<article>{story}{comments}</article>{sidebar}",
    "{sidebar}<main>{story}{comments}</main>",
    "<table><tr><td>{sidebar}<td>{story}{comments}</table>",
    "{story}{comments}{sidebar}",
)
ARTICLE_TEMPLATES = (
    "<h1>{title}</h1>{body}",
    "<h2>{title}</h2>{body}",
    "<h1>{title}</h1><div class=c>{body}</div>",
    "<header><h1>{title}</h1></header><div class=c>{body}</div>",
)
PARAGRAPH_TEMPLATES = (
    "<p>{}</p>",
    "<div class=d>{}</div>",
    "<section><p>{}</p></section>",
)
COMMENT_TEMPLATES = (
    "",
    "<div class=e><div class=f>{name}</div><p>{text}</p></div>",
    "<div class=e><p>{text}</p></div>",
    "<div class=e><b>{name}</b> {text}</div>",
    "<li><span>{name}</span><p>{text}</p></li>",
    "<article><b>{name}</b><p>{text}</p></article>",
)


def render_site_page(
    layout: str, article: str, paragraph: str, comment: str, seed: int
) -> tuple[str, str]:
    """Render a page from the given templates and return its HTML and expected article text."""
    rng = random.Random(seed)

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(rng, rng.randint(min_words, max_words))

    title = random_text(4, 9)
    body = [random_text(15, 70) for _ in range(rng.randint(2, 7))]
    comments = [
        comment.format(name=random_text(1, 3), text=random_text(10, 50))
        for _ in range(seed % 9)
    ]
    sidebar_links = "".join(
        f"<li><a href=/{n}>{random_text(2, 6)}</a>" for n in range(5)
    )
    content = layout.format(
        story=article.format(title=title, body="".join(map(paragraph.format, body))),
        comments=f"<div class=g><h3>Have your say</h3>{''.join(comments)}</div>",
        sidebar=f"<div class=h><h3>Latest</h3><ul>{sidebar_links}</ul><p>{random_text(10, 25)}</div>",
    )
    html = (
        f"<title>{title} | Example</title><div class=i><a href=/>Home</a></div>"
        f"<div class=j>We store small files on your device.</div><div class=k>{random_text(6, 14)}</div>"
        f"{content}<div class=l><p>All rights reserved.</div>"
    )
    return html, "\n".join([title, *body])
