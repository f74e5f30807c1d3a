"""DataFrame operators of the session, category, sampling and page-flow reports."""
