"""Training, saving and applying the bandwidth regressors and the fault classifier."""
