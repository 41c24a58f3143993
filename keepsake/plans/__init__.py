"""keepsake.plans"""
