"""Response bodies and pages that are easily misread; all are made up."""

from __future__ import annotations

import pytest

from marketmood.session import default_folder
from marketmood.sources.pages import posts_of_page


def test_pages_are_read_as_browsers_do():
    page = '<article/><time datetime="1" datetime="2"></time><div lang="en">post</div></article>'
    assert posts_of_page(page) == [{"article_pos": 0, "timestamp": "1", "text": "post"}]


def test_default_folder_is_on_the_default_file_system(spark):
    assert default_folder(spark).startswith("file:/")
