"""Synthetic, hand-written HTML pages in several markup styles, with their expected article text."""

TITLE = "Harbour bridge reopens after repairs"
BLOCKS = [
    "The harbour bridge reopened on Monday after eight months of repairs, ending long detours for commuters.",
    "Engineers replaced the bearings & resurfaced both lanes. The work cost less than the council had feared.",
    "Cyclists will have to wait a little longer.",
    "Their path, which runs along the eastern side, is due to open in spring once new railings have been fitted.",
]
ARTICLE = "\n".join([TITLE, *BLOCKS])

_PARAGRAPHS = [f"<p>{block.replace('&', '&amp;')}</p>" for block in BLOCKS]
_BODY = "\n".join(_PARAGRAPHS)
_NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("News", "Sport", "Weather", "Culture")
)
_READER_COMMENT = "I drove over it this morning and must say that the surface is far smoother than it ever was before."
_PUBLISHER_DESCRIPTION = "The Gazette has covered the town and its harbour since 1902 and is owned by a trust of its readers."

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>{TITLE} | Gazette</title><style>p{{margin:0}}</style></head><body>
        <header><h1>The Gazette</h1><nav><ul>{_NAV_LINKS}</ul></nav></header>
        <div class="cookie-banner"><p>This site stores small files on your device.</p><button>Accept</button></div>
        <main><article><h1>{TITLE}</h1>{_BODY}</article>
        <section id="comments"><h2>3 responses</h2><article class="comment"><p>{_READER_COMMENT}</p></article></section></main>
        <aside><h3>About us</h3><p>{_PUBLISHER_DESCRIPTION}</p></aside><footer><p>&copy; 2025 The Gazette</p></footer></body></html>""",
    "named divisions": f"""<body><div id="page"><div id="masthead">The Gazette</div><ul class="main-menu">{_NAV_LINKS}</ul>
        <div id="content"><div class="post"><h1 class="post-title">{TITLE}</h1>
        <div class="entry-content">{_BODY}</div></div>
        <div class="comments-area"><div class="comment-body"><p>{_READER_COMMENT}</p></div></div></div>
        <div id="sidebar"><div class="widget"><p>{_PUBLISHER_DESCRIPTION}</p></div></div>
        <div id="footer">Printed weekly.</div></div>""",
    "meaningless names": f"""<div class="x1"><ul>{_NAV_LINKS}</ul></div><div class="x2">
        <div class="x3"><h1>{TITLE}</h1>{_BODY}</div><div class="x4"><h3>More</h3><ul>{_NAV_LINKS}</ul></div></div>
        <div class="x5">&copy; 2025 The Gazette</div>""",
    "insets": f"""<nav><ul>{_NAV_LINKS}</ul></nav><article><header><h1>{TITLE}</h1></header>{_PARAGRAPHS[0]}
        <div class="ad-slot">Save on garden furniture this weekend only.</div>{_PARAGRAPHS[1]}
        <aside><p>{_PUBLISHER_DESCRIPTION}</p></aside>{_PARAGRAPHS[2]}<script>write("<p>no</p>")</script>{_PARAGRAPHS[3]}
        <form><label>Your email</label><input name="email"><button>Send</button></form>
        <footer>Filed under transport.</footer></article>""",
    "table": f"""<table><tr><td><ul>{_NAV_LINKS}</ul></td><td><h1>{TITLE}</h1>{_BODY}</td></tr></table>
        <div class="copyright">The Gazette</div>""",
    "unclosed tags": f"""<HTML><BODY><NAV><UL><LI><A HREF=/>Home<LI><A HREF=/n>News</UL></NAV><!-- <p>old</p> -->
        <ARTICLE><H1>{TITLE}</H1>{_BODY.replace("</p>", "").replace("<p>", "<P><B>")}</ARTICLE><FOOTER>The Gazette""",
    "main only": f"""<div role="navigation"><a href="/">Home</a> | <a href="/n">News</a></div>
        <main><h1>{TITLE}</h1>{_BODY}</main><div role="contentinfo">Printed weekly.</div>""",
    "bare": f"<h1>{TITLE}</h1>{_BODY}",
}
