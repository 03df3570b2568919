SELECT * FROM equation_application
