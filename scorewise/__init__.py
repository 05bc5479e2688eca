"""scorewise: credit-risk analytics on Spark DataFrames.

Clean and encode card accounts, derive repayment-behaviour features, profile bad rates, bin
features and rank them by Weight of Evidence and Information Value, fit logistic and boosted-tree
classifiers with MLlib, evaluate and explain them, and turn them into scorecards, threshold
policies and per-account decisions.
"""

__version__ = "0.1.0"
