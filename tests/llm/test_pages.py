"""Page trees of HTML that leaves out tags."""

import pytest

from quotelake.llm.pages import block_text, parse_page


@pytest.mark.parametrize("html", [
    "<html><head><title>Name</title><body><p>Some text</p></body></html>",
    "<head><meta charset=utf-8><title>Name</title><p>Some text",
    "<head><title>Name</title> Some text",
    "<title>Name</title><p>Some text",
    "<head><noscript><img src=a></noscript><title>Name</title></head><body>Some text</body>",
    "<p>Some <svg/>text</p>",
    "<p>Some <math/>text</p>",
    "<p>Some <svg><g/><text>drawn</text></svg>text</p>",
])
def test_text_is_not_hidden(html):
    assert block_text(parse_page(html)[0], set()) == "Some text"
