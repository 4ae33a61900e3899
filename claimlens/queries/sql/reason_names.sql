SELECT unnest([
    'den_referral_required', 'den_out_of_network', 'den_service_excluded', 'den_med_nec_other',
    'den_med_nec_behavioral', 'den_benefit_limit', 'den_member_not_covered', 'den_investigational',
    'den_administrative', 'den_other'
]) AS denial_reason
