import os

import pytest

from seatlens.__main__ import parse_args


def test_parse_args_requires_a_command():
    with pytest.raises(SystemExit):
        parse_args([])
    assert parse_args(["audit", "--database", "d", "--reports", "r"]).source is None
