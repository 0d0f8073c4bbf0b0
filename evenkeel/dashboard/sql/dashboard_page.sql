WITH {{bucketed}}, {{profiles}},
{{view_tests}},
{{pages}}
