"""Distributed classifiers that train on a feature matrix and predict a risk score for each row."""
