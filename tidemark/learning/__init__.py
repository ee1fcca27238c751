"""Models trained on trades, calibration points and case review outcomes."""
