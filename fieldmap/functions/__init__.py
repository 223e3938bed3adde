"""fieldmap.functions"""
