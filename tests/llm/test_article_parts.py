"""Parts of an article that look like boilerplate, on made-up pages."""

from tidewater.llm.page_text import extract, learn_wrapper


def texts(body, n=6):
    pages = [f"<body><nav>Menu</nav>{body.replace('#', str(i))}<p>Our shop is open</p></body>" for i in range(n)]
    wrapper = learn_wrapper(pages)
    return [extract(p, wrapper) for p in pages]


def test_headings_that_all_pages_share_stay_amid_the_article():
    found = texts("<article><h1>Dish #</h1><h2>Ingredients</h2><p>Take # eggs and # spoons of flour.</p><h2>Method</h2><p>Stir # times, then bake for # minutes.</p></article>")
    assert found[3] == "Dish 3\nIngredients\nTake 3 eggs and 3 spoons of flour.\nMethod\nStir 3 times, then bake for 3 minutes."


def test_sentences_are_not_split_at_names_of_asides():
    found = texts('<article><p>The <span class="share">share</span> price <b>rose</b> by # points.</p><p>Text # goes on. <a class="share">Share</a></p></article>')
    assert found[2] == "The share price rose by 2 points.\nText 2 goes on."


def test_an_aside_ends_with_its_own_tag():
    found = texts('<article><p>Article # has its own text.</p><span class="notice">Cookie <span>policy</span> applies here #</span><p>More of # here.</p></article>')
    assert found[1] == "Article 1 has its own text.\nMore of 1 here."


def test_a_section_about_social_history_stays():
    found = texts('<article><p>Town # lies by a river.</p><section class="social history"><p>In # people moved there.</p></section><section class="social"><p>Like us #</p></section></article>')
    assert found[4] == "Town 4 lies by a river.\nIn 4 people moved there."
