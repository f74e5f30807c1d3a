"""Report plans: a task's inputs wired through the operators, and the jobs
that store the reports."""
