"""fieldmap.operators"""
