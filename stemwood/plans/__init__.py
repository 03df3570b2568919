"""End-to-end jobs that read inputs, run the operators, and write results and reports."""
