WITH equations AS {{project_equations}} SELECT * FROM {{completed_equations}}
