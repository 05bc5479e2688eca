"""DataFrame operators: features, sampling, profiling, binning and WOE, metrics, models, scorecards."""
