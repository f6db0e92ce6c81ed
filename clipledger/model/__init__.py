"""Predict whether a received coupon will be redeemed within 15 days."""
