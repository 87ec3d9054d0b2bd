"""Labelled page layouts that the content model is trained on.

``data-main`` says whether an element belongs to the main text ("1") or not ("0"); elements
inside take over the label. {s} stands for a few words, {l} for a paragraph, {a} for links.
The texts are filler: the model learns from the layout, not from words.
"""

LAYOUTS = (
    """<body data-main="0"><nav><ul>{a}</ul></nav><div class="ad">{s}</div>
    <article data-main="1"><h1>{s}</h1><p>{l}</p><p>{l}</p><p>{s}</p><ul><li>{l}</li><li>{s}</li></ul><p>{l}</p></article>
    <footer>{s}</footer></body>""",
    """<body data-main="0"><header class="site-header"><div class="logo">{s}</div><nav class="menu"><ul>{a}</ul></nav></header>
    <div class="cookie-notice" role="alert"><p>{l}</p><button>{s}</button></div>
    <main data-main="1"><article class="post"><h1>{s}</h1><p>{l}</p><h2>{s}</h2><p>{l}</p><blockquote>{l}</blockquote>
    <section class="comments" id="comments" data-main="0"><h2>{s}</h2><div class="comment"><p>{l}</p></div><div class="comment"><p>{s}</p></div></section>
    </article></main><aside class="sidebar"><h3>{s}</h3><ul>{a}</ul><p>{l}</p></aside><footer><p>{s}</p><ul>{a}</ul></footer></body>""",
    """<body data-main="0"><div id="header"><h1>{s}</h1></div><div id="navbar"><ul>{a}</ul></div>
    <div id="content" class="content" data-main="1"><h2 class="title">{s}</h2><div class="entry-content"><p>{l}</p><p>{s}</p><pre>{l}</pre>
    <table><tr><th>{s}</th><td>{s}</td></tr><tr><td>{s}</td><td>{l}</td></tr></table></div>
    <div class="advert sponsored" data-main="0"><p>{l}</p></div><p>{l}</p></div>
    <div id="sidebar" class="widget"><h3>{s}</h3><p>{l}</p><ul>{a}</ul></div>
    <div id="footer" class="copyright"><p>{s}</p></div></body>""",
    """<body data-main="0"><nav><ul>{a}</ul></nav><div class="ad">{s}</div><article data-main="1"><h1>{s}</h1><p>{s}</p></article><footer>{s}</footer></body>""",
    """<body data-main="0"><div class="wrapper container"><div class="top-menu">{a}</div><div id="main" data-main="1"><h1>{s}</h1><p>{l}</p><p>{l}</p></div>
    <div class="user-comments"><p>{l}</p></div><div class="right-sidebar"><p>{l}</p></div></div></body>""",
    """<body data-main="1"><h1>{s}</h1><p>{l}</p><p>{l}</p></body>""",
    """<body data-main="1"><p>{s}</p><p>{s}</p></body>""",
    """<body data-main="0"><header><h1>{s}</h1><nav><ul>{a}</ul></nav></header><article data-main="1"><h1>{s}</h1><p>{s}</p>
    <aside class="pullout" data-main="0"><p>{s}</p></aside><p>{l}</p><form data-main="0"><p>{s}</p></form><div class="ad" data-main="0">{s}</div>
    <p>{l}</p><div class="notice" data-main="0">{l}</div><p>{s}</p>
    <section class="comments" data-main="0"><h2>{s}</h2><p>{l}</p></section></article><aside><p>{s}</p></aside><footer>{s}</footer></body>""",
    """<body data-main="0"><div class="banner notice"><p>{s}</p></div><ul class="breadcrumb">{a}</ul>
    <div class="main"><div class="article-body text" data-main="1"><h1>{s}</h1><p>{l}</p><p>{l}</p><figure><figcaption>{s}</figcaption></figure><ol><li>{l}</li><li>{l}</li></ol></div>
    <div class="related recommended"><h3>{s}</h3><ul>{a}</ul></div><form class="newsletter subscribe"><label>{s}</label><p>{l}</p><select><option>{s}</option><option>{s}</option></select><button>{s}</button></form>
    <div class="comment-list discussion"><p>{l}</p><p>{l}</p><ol><li>{l}</li></ol></div></div>
    <div class="share social"><ul>{a}</ul></div><footer class="page-footer"><p>{l}</p></footer></body>""",
    """<body data-main="0"><div class="topbar login"><form><label>{s}</label><button>{s}</button></form></div><nav>{s}</nav>
    <main data-main="1"><header><h1>{s}</h1></header><p>{l}</p><section><h2>{s}</h2><p>{l}</p><dl><dt>{s}</dt><dd>{l}</dd></dl></section>
    <aside data-main="0"><p>{l}</p></aside><form data-main="0"><p>{s}</p><label>{s}</label></form><p>{l}</p><div class="ads" data-main="0">{s}</div>
    <div class="notice warning" data-main="0"><p>{l}</p></div><nav class="pagination" data-main="0"><ul>{a}</ul></nav></main>
    <div class="disclaimer consent gdpr"><p>{l}</p></div><div class="popup modal promo"><p>{s}</p></div></body>""",
    """<body data-main="0"><div role="banner">{s}</div><div role="navigation"><ul>{a}</ul></div>
    <div role="main" class="story" data-main="1"><h1 class="headline">{s}</h1><div>{l}</div><div>{l}</div><p>{s}</p><ul><li>{s}</li><li>{s}</li></ul></div>
    <div role="complementary">{l}</div><div role="search"><form>{s}</form></div>
    <ul class="comments replies"><li><p>{l}</p></li><li><p>{l}</p></li></ul><div role="contentinfo">{s}</div></body>""",
)
SHORT = "A few words here."
LONG = "This paragraph says something, and it goes on for a while. It has commas, and more than one sentence in it."
LINKS = '<li><a href="/x">Some link</a></li>' * 5


def labelled_pages() -> list[str]:
    """The layouts filled in three ways: with paragraphs, with short ones, and with many."""
    many = "<p>{l}</p>" * 15
    filled = [(x, text) for x in LAYOUTS for text in (LONG, SHORT)]
    filled += [(x.replace("<p>{l}</p><p>{l}</p>", many).replace("</h1><p>{l}</p>", "</h1>" + many), LONG) for x in LAYOUTS]
    return [x.replace("{l}", text).replace("{s}", SHORT).replace("{a}", LINKS) for x, text in filled]
