SELECT DISTINCT
  cu->>'$.persistentCustomerId' AS pcid,
  cu->>'$.customerAgent.recordId' AS sfdc_acct_id,
  cu->>'$.customerName.firstName' AS frst_nm,
  cu->>'$.customerName.lastName' AS lst_nm,
  cu->>'$.customerName.middleName' AS mid_nm,
  cu->>'$.primaryEmailAdr' AS acct_email_adr,
  cu->>'$.primaryPhoneNum' AS ph_nb,
  cu->>'$.mailingAdr.addressLine1Text' AS mlng_str_adr,
  cu->>'$.mailingAdr.cityLocalityName' AS mlng_cty_nm,
  cu->>'$.mailingAdr.districtTownName' AS mlng_st_cd,
  cu->>'$.mailingAdr.countryCode' AS mlng_ctry_txt,
  cu->>'$.mailingAdr.postalCode' AS mlng_pstl_cd,
  cu->>'$.fraud' AS frd_ind,
  cu->>'$.noFly' AS no_fly_ind
FROM {{objs}} o
