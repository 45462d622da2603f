"""What Python workers keep between tasks."""

from surveyframe.llm.workers import held, let_go


def test_tables_are_built_again_after_they_were_let_go():
    first = held("test", list)
    assert held("test", list) is first
    let_go()
    assert held("test", list) is not first
