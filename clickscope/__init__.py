"""Clickstream session analytics for an online shop, built on Spark DataFrames.

The package turns a raw page-action log, a user table and stored analysis tasks
into session distributions, stratified session samples, category rankings and
page-flow conversion rates.  Every operator is a plain ``DataFrame -> DataFrame``
function so that Catalyst sees one declarative plan per report.
"""

__all__ = ["schemas"]
