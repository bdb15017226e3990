"""Only an element's own class, id, role, style or hidden attribute tells what it is.

All texts here are made up for the tests.
"""

import time

import pytest

from mutscape.llm import main_text


@pytest.mark.parametrize("attributes", [
    'href="/hidden-gems"', 'title="The hidden valley"', 'data-id="form-7"', 'data-role="share"', "href=/p?id=ad", "data-hidden", "title='class=ad'",
])
def test_words_in_other_attributes_hide_nothing(attributes):
    page = f"<article><p>One two three.</p><div {attributes}>Four five six.</div></article>"
    assert main_text.Page(page).main_text() == "One two three. Four five six."


@pytest.mark.parametrize("attributes", [
    "hidden", 'title="a b" HIDDEN', 'aria-hidden = "true"', "class=ad", "href=/x id='share'", 'role="navigation"', 'style="display: none"', 'title="x"class="ad"',
])
def test_own_attributes_still_count(attributes):
    page = f"<article><p>One two three.</p><div {attributes}>Four five six.</div></article>"
    assert main_text.Page(page).main_text() == "One two three."


@pytest.mark.parametrize("page", [
    '<article class="post category-social-media">{}</article>',
    '<article class="post tag-search comments-open">{}</article>',
    '<div class="post type-post comments-closed has-sidebar">{}</div>',
    '<div class="social"><article class="widget"><h1>Title</h1>{}</article></div>',
    '<form id="form1" class="search-form"><nav>Menu</nav><article>{}</article></form>',
    '<form><div class="ad">Buy</div><main>{}</main><footer>End</footer></form>',
    '<div class="sidebar-right"><main>{}</main><div class="sidebar">More</div></div>',
    '<article><div class="entry-header"><h1>Title</h1></div>{}</article>',
])
def test_articles_in_containers_with_marginal_names(page):
    body = "<p>One two three, four five six.</p><p>Seven eight nine.</p>"
    found = main_text.Page(page.format(body)).main_text()
    assert found.removeprefix("Title ") == "One two three, four five six. Seven eight nine."
    assert ("Title" in page) == found.startswith("Title ")


@pytest.mark.parametrize("page", [
    '<article><p>Main text here.</p></article><form><label>Name</label></form>',
    '<article><p>Main text here.</p><div class="related-posts"><article><h2>Other</h2><p>Teaser.</p></article></div></article>',
    '<div class="site-header"><h1>Site</h1></div><article><p>Main text here.</p></article>',
    '<article><p>Main text here.</p></article><section id="comments"><article class="comment"><p>I agree with that.</p></article></section>',
    '<article><p>Main text here.</p><div class="post-share">Share it</div></article>',
])
def test_what_surrounds_the_article_stays_out(page):
    assert main_text.Page(page).main_text() == "Main text here."


@pytest.mark.parametrize("piece", ["<a ", '<a b="', '<a b=">"', "<a '>", "<!", "<!--", "<div class=ad><form>", "<form><h1>"])
def test_broken_markup_is_read_in_one_pass(piece):
    started = time.process_time()
    main_text.Page("<p>Text</p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 15
