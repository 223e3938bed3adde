"""fieldmap.streaming"""
