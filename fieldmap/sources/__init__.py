"""fieldmap.sources"""
