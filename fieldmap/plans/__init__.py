"""fieldmap.plans"""
